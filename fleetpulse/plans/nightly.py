"""The nightly load: bring each day's deliveries of all monitoring sources into the store.

Every source has a target table that the reports read.  A load log lists the days loaded so
far, so each run takes only what is new: usually one day, or a backlog of many at once.  The
targets continue from what earlier loads stored, so they do not depend on how the days were
grouped.  A day is logged after its rows are stored; if a run stops before that, the next one
loads the day again, which adds nothing twice.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.plans import blocking, errors, files, jobs, querystats, samples, waits
from fleetpulse.plans.tables import append_new, stored, values_of
from fleetpulse.session import new_work_dir
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.tables import Store

LOG_SCHEMA = "source string, day date, delivered long"


@dataclass
class Source:
    """How one source is loaded: the column that dates a delivery, the load into a folder and its target table."""

    delivered_at: str
    load: Callable[[SparkSession, DataFrame, str], None]
    target: Callable[[SparkSession, str], DataFrame]
    stored_at: str


def _load_samples(counters: DataFrame) -> Callable[[SparkSession, DataFrame, str], None]:
    return lambda spark, rows, path: samples.ingest_load(spark, rows, counters, f"{path}/clean", f"{path}/quarantine")


def sources(counters: DataFrame) -> dict[str, Source]:
    """The seven sources by table name; readings are validated against the counter catalog."""
    return {
        "counter_samples": Source("ingested_at", _load_samples(counters), samples.stored_samples, "ingested_at"),
        "wait_snapshots": Source("captured_at", waits.append_wait_deltas, waits.stored_wait_deltas, "interval_end"),
        "query_stats": Source("captured_at", querystats.ingest_stats, querystats.stored_query_deltas, "interval_end"),
        "session_snapshots": Source("captured_at", blocking.ingest_sessions, blocking.stored_sessions, "captured_at"),
        "job_runs": Source("started_at", jobs.merge_job_load, jobs.stored_runs, "started_at"),
        "error_log": Source("logged_at", errors.append_events, errors.stored_events, "logged_at"),
        "file_stats": Source("captured_at", files.append_file_deltas, files.stored_file_deltas, "interval_end"),
    }


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """Source, day and delivered rows of every day loaded so far."""
    return stored(spark, f"{target}/load_log", LOG_SCHEMA)


def load_new_days(spark: SparkSession, store: Store, target: str, before: datetime.date | None = None) -> None:
    """Load the deliveries of all days not in the load log (only days earlier than ``before``, if given)."""
    done = load_log(spark, target)
    for name, source in sources(store.perf_counters).items():
        rows = getattr(store, name)
        if before is not None:
            rows = rows.filter(F.col(source.delivered_at) < F.lit(datetime.datetime.combine(before, datetime.time(), datetime.timezone.utc)))
        day = t.utc_date(source.delivered_at)
        loaded = set(values_of(done.filter(F.col("source") == name), "day"))
        counts = {r[0]: r[1] for r in rows.groupBy(day.alias("day")).count().collect() if r[0] not in loaded}
        if not counts:
            continue
        first = datetime.datetime.combine(min(counts), datetime.time(), datetime.timezone.utc)
        new = rows.filter((F.col(source.delivered_at) >= F.lit(first)) & day.isin(list(counts)))
        source.load(spark, new, f"{target}/{name}")
        log = spark.createDataFrame([(name, d, n) for d, n in counts.items()], LOG_SCHEMA)
        append_new(spark, log.coalesce(1), f"{target}/load_log", ["source", "day"])


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """Per source and day with deliveries: rows delivered, and rows of its target that are dated on that day."""
    per_day = []
    for name, source in sources(spark.createDataFrame([], SCHEMAS["perf_counters"])).items():
        rows = source.target(spark, f"{target}/{name}")
        per_day.append(rows.groupBy(t.utc_date(source.stored_at).alias("day")).agg(F.count("*").alias("stored")).select(
            F.lit(name).alias("source"), "day", "stored"))
    counts = reduce(DataFrame.unionByName, per_day)
    return load_log(spark, target).join(counts, ["source", "day"], "left").select(
        "source", "day", "delivered", F.coalesce("stored", F.lit(0)).cast("long").alias("stored"))


def nightly_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a store's deliveries into fresh tables, first the backlog and then the last day, and report both."""
    target, store = new_work_dir(spark, "nightly"), Store(spark, folder)
    last = store.counter_samples.agg(F.max(t.utc_date("ingested_at"))).first()[0]
    load_new_days(spark, store, target, before=last)
    load_new_days(spark, store, target)
    return load_report(spark, target)


_DAY = "CAST({} AT TIME ZONE 'UTC' AS DATE)"
_DELIVERED = "\nUNION ALL ".join(
    f"SELECT '{name}' AS source, {_DAY.format(s.delivered_at)} AS day, count(*) AS delivered FROM {name} GROUP BY ALL"
    for name, s in sources(None).items())
_TARGET_SQL = {"counter_samples": samples.CLEAN_SQL, "wait_snapshots": waits.WAIT_DELTAS_SQL, "query_stats": querystats.QUERY_DELTAS_SQL,
               "session_snapshots": blocking.SESSIONS_SQL, "job_runs": jobs.RUNS_SQL, "error_log": errors.EVENTS_SQL,
               "file_stats": files.FILE_DELTAS_SQL}
_STORED = "\nUNION ALL ".join(
    f"SELECT '{name}' AS source, CAST({s.stored_at} AS DATE) AS day, count(*) AS stored FROM ({_TARGET_SQL[name]}) GROUP BY ALL"
    for name, s in sources(None).items())
LOAD_REPORT_SQL = f"""WITH d AS ({_DELIVERED}),
s AS ({_STORED})
SELECT source, day, delivered, coalesce(stored, 0) AS stored FROM d LEFT JOIN s USING (source, day)"""
