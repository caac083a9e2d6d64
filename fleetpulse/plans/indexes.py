"""Index use: indexes that only cost, and tables that lack one.

Use is counted since the server's start.  The last capture before each restart holds what was
counted until then, so these rows together give an index's use over all captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.tables import Store

TABLE = ["server_id", "database_name", "table_name"]
INDEX = [*TABLE, "index_id"]
USE = ["seeks", "scans", "lookups", "updates"]


def total_use(usage: DataFrame) -> DataFrame:
    """One row per index: summed use, ``base_scans`` (scans while it was the table itself), first capture, latest row
    (``last``) and whether the server's latest capture still has it (``present``)."""
    row = F.struct("captured_at", *USE, "index_name", "index_kind", "is_unique", "size_mb")
    lives = usage.groupBy(*INDEX, "server_started_at").agg(F.max(row).alias("last"), F.min("captured_at").alias("first_seen_at"))
    scans = F.when(F.col("last.index_kind") == "base", F.col("last.scans")).otherwise(0)
    per = lives.groupBy(*INDEX).agg(*[F.sum(F.col("last")[c]).alias(c) for c in USE], F.sum(scans).alias("base_scans"),
                                    F.min("first_seen_at").alias("first_seen_at"), F.max("last").alias("last"))
    latest = per.groupBy("server_id").agg(F.max("last.captured_at").alias("_latest"))
    return per.join(latest, "server_id").withColumn("present", F.col("last.captured_at") == F.col("_latest")).drop("_latest")


def never_read(usage: DataFrame) -> DataFrame:
    """Present secondary indexes without a single read; unique ones enforce a rule and are left out."""
    last = F.col("last")
    return total_use(usage).filter(
        F.col("present") & (last["index_kind"] == "secondary") & ~last["is_unique"]
        & (F.col("seeks") == 0) & (F.col("scans") == 0) & (F.col("lookups") == 0)).select(
        *INDEX, last["index_name"].alias("index_name"), last["size_mb"].alias("size_mb"), "updates", "first_seen_at")


def unused_indexes(spark: SparkSession, folder: str) -> DataFrame:
    return never_read(Store(spark, folder).index_usage)


_UTC = "AT TIME ZONE 'UTC'"
_USE_SQL = f"""lives AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY server_id, database_name, table_name, index_id, server_started_at ORDER BY captured_at DESC) AS rn FROM index_usage) WHERE rn = 1),
latest AS (SELECT u.* FROM index_usage u WHERE captured_at = (SELECT max(captured_at) FROM index_usage m WHERE m.server_id = u.server_id))"""

UNUSED_SQL = f"""WITH {_USE_SQL},
n AS (SELECT server_id, database_name, table_name, index_id, sum(updates) AS updates FROM lives GROUP BY ALL
      HAVING sum(seeks) + sum(scans) + sum(lookups) = 0),
f AS (SELECT server_id, database_name, table_name, index_id, min(captured_at) {_UTC} AS first_seen_at FROM index_usage GROUP BY ALL)
SELECT l.server_id, l.database_name, l.table_name, l.index_id, l.index_name, l.size_mb, CAST(n.updates AS BIGINT) AS updates, f.first_seen_at
FROM latest l JOIN n USING (server_id, database_name, table_name, index_id) JOIN f USING (server_id, database_name, table_name, index_id)
WHERE l.index_kind = 'secondary' AND NOT l.is_unique"""


def scanned_tables(usage: DataFrame) -> DataFrame:
    """Present tables read more often by a scan of all rows than through an index, with the volume scanned."""
    per = total_use(usage)
    base = F.col("present") & (F.col("last.index_kind") == "base")
    g = per.groupBy(*TABLE).agg(F.sum("base_scans").alias("full_scans"), F.sum("seeks").alias("seeks"),
                                F.sum(F.when(base, F.col("last.size_mb"))).alias("size_mb"), F.max("present").alias("_present"))
    return g.filter(F.col("_present") & (F.col("full_scans") > F.col("seeks"))).select(
        *TABLE, "full_scans", "seeks", "size_mb", (F.col("full_scans") * F.col("size_mb")).alias("scanned_mb"))


def missing_index_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return scanned_tables(Store(spark, folder).index_usage)


SCANNED_SQL = f"""WITH {_USE_SQL},
t AS (SELECT server_id, database_name, table_name, coalesce(sum(scans) FILTER (WHERE index_kind = 'base'), 0) AS full_scans, sum(seeks) AS seeks
      FROM lives GROUP BY ALL),
s AS (SELECT server_id, database_name, table_name, sum(size_mb) FILTER (WHERE index_kind = 'base') AS size_mb FROM latest GROUP BY ALL)
SELECT server_id, database_name, table_name, CAST(full_scans AS BIGINT) AS full_scans, CAST(seeks AS BIGINT) AS seeks, size_mb,
       full_scans * size_mb AS scanned_mb
FROM t JOIN s USING (server_id, database_name, table_name) WHERE full_scans > seeks"""
