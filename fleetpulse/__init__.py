"""fleetpulse: analytics over the central store of a database-server monitor, on Spark.

The library turns what collectors deliver (counter samples, wait and plan-cache
snapshots, blocking captures, job history, error logs, file I/O) into clean
tables, rollups, alerts and reports.  Everything is expressed as lazy
DataFrame plans over built-in Spark expressions so Catalyst prunes columns,
pushes filters into the Parquet scan and aggregates partially before each
shuffle.

Layout:

* ``sources``    explicit schemas and readers for the stored tables and landing folders
* ``functions``  column expressions: time buckets, validity rules, text parsing
* ``operators``  reusable DataFrame building blocks (dedup, previous-row, runs, percentiles, fits)
* ``plans``      the reports and jobs, one module per subject
* ``streaming``  the Structured Streaming jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
