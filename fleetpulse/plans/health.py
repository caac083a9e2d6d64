"""The daily server health report: one row per server and day with readings.

It combines CPU and memory readings, kept alerts, failed jobs, deadlocks from the
error log, blocking captures and the top non-idle wait.  Each part is a daily
aggregate per server joined on (server, day); every part is small next to the
readings, so the joins are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.plans.alerts import alerts_table
from fleetpulse.plans.blocking import clean_sessions
from fleetpulse.plans.counters import CPU, store_readings
from fleetpulse.plans.errors import events
from fleetpulse.plans.jobs import runs
from fleetpulse.plans.tables import overwrite_partitions
from fleetpulse.plans.waits import is_idle, wait_deltas
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

KEY = ["server_id", "day"]
AVAILABLE_MB = 2
DEADLOCK_ERROR = 4105
REPORT_COLUMNS = ["server_id", "day", "cpu_mean", "cpu_p95", "min_available_mb", "alerts", "critical_alerts",
                  "failed_jobs", "deadlocks", "blocked_captures", "top_wait"]


def health(readings: DataFrame, alerts: DataFrame, run_rows: DataFrame, event_rows: DataFrame, sessions: DataFrame,
           deltas: DataFrame) -> DataFrame:
    r = readings.withColumn("day", t.utc_date("collected_at"))
    cid = F.col("counter_id")
    base = r.groupBy(*KEY).agg(
        F.avg(F.when(cid == CPU, F.col("value"))).alias("cpu_mean"),
        F.percentile(F.when(cid == CPU, F.col("value")), 0.95).alias("cpu_p95"),
        F.min(F.when(cid == AVAILABLE_MB, F.col("value"))).alias("min_available_mb"))
    al = alerts.groupBy("server_id", t.utc_date("fired_at").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("severity") == "critical").alias("critical_alerts"))
    jobs = run_rows.filter(F.col("outcome") == "failed").groupBy(
        "server_id", t.utc_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("failed_jobs"))
    dl = event_rows.filter(F.col("error_number") == DEADLOCK_ERROR).groupBy(
        "server_id", t.utc_date("logged_at").alias("day")).agg(F.count(F.lit(1)).alias("deadlocks"))
    bl = sessions.filter(F.col("blocker").isNotNull()).groupBy("server_id", t.utc_date("captured_at").alias("day")).agg(
        F.count_distinct("captured_at").alias("blocked_captures"))
    wt = deltas.filter(~is_idle(F.col("wait_type"))).groupBy(
        "server_id", t.utc_date("interval_end").alias("day"), "wait_type").agg(F.sum("wait_ms").alias("_w"))
    w = Window.partitionBy(*KEY).orderBy(F.col("_w").desc(), F.col("wait_type"))
    top = wt.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        *KEY, F.col("wait_type").alias("top_wait"))
    out = base
    for part in (al, jobs, dl, bl, top):
        out = out.join(part, KEY, "left")
    counts = ["alerts", "critical_alerts", "failed_jobs", "deadlocks", "blocked_captures"]
    return out.select(*KEY, "cpu_mean", "cpu_p95", "min_available_mb",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "top_wait")


def store_health(store: Store) -> DataFrame:
    return health(store_readings(store), alerts_table(store), runs(store.job_runs), events(store.error_log),
                  clean_sessions(store.session_snapshots), wait_deltas(store.wait_snapshots))


def write_health(report: DataFrame, path: str) -> None:
    """Write the report partitioned by day; recomputed days replace their old rows, other days stay."""
    overwrite_partitions(report, path, ["day"])


def daily_server_health_report(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "health")
    write_health(store_health(Store(spark, folder)), path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)
