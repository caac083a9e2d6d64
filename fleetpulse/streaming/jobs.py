"""The monitor's streaming jobs over landing folders of delivered files.

Every job reads a landing folder as a file stream with the fixed schema and
handles each micro-batch with ``foreachBatch``.  State lives in tables below the
job's folder (readings or moments seen so far, and the results), so rows that
arrive late by any amount still count, and a redelivered ``sample_id`` counts
once.  Each batch only rewrites what its rows touch: the days of the rollup, or
the series, servers or clients whose results can change.  Spark records the
progress in the checkpoint; after a stop the stream restarts there, and a batch
that is run again (same batch id, same files) rewrites the same rows, so the
result tables never hold a duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import time as t
from fleetpulse.operators import readings as rd
from fleetpulse.operators.sequence import gap_groups, running_total, with_neighbour
from fleetpulse.plans import alerts as al
from fleetpulse.plans.errors import login_failures
from fleetpulse.plans.samples import apply_rollup_load, record_new_readings, rollup_rows
from fleetpulse.plans.tables import append_new, current, kept_on_disk, overwrite_partitions, replace_table, stored, was_replaced
from fleetpulse.plans.waits import append_wait_deltas, stored_wait_deltas
from fleetpulse.sources.tables import read_landing_stream

SERIES = ["server_id", "counter_id", "instance"]


@dataclass
class StreamJob:
    """A started stream and the folder its tables live in."""

    query: StreamingQuery
    folder: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")


def _start(stream: DataFrame, handle, folder: str, available_now: bool, name: str) -> StreamJob:
    w = stream.writeStream.queryName(name).foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return StreamJob(w.start(), folder)


def _batch_report(spark: SparkSession, batch: DataFrame, batch_id: int, counters: DataFrame, counted: int,
                  folder: str) -> None:
    """Rows, invalid rows and redelivered rows of one micro-batch (replaced if the batch runs again)."""
    cls = rd.classified(batch, counters)
    rep = cls.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("invalid")).select(
        F.lit(batch_id).cast("long").alias("batch_id"), "rows", "invalid",
        (F.col("rows") - F.col("invalid") - F.lit(counted)).alias("redelivered"), F.lit(counted).cast("long").alias("counted"),
        F.current_timestamp().alias("processed_at"))
    overwrite_partitions(rep, f"{folder}/batches", ["batch_id"])


# ---------------------------------------------------------------- hourly rollup

def start_hourly_rollup(spark: SparkSession, landing: str, counters: DataFrame, folder: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamJob:
    """Streaming hourly rollup: ``rollup`` (per series and UTC hour), ``readings`` and per-batch ``batches``."""
    stream = read_landing_stream(spark, landing, "counter_samples", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = apply_rollup_load(spark, batch, batch_id, counters, f"{folder}/readings", f"{folder}/rollup")
        _batch_report(spark, batch, batch_id, counters, counted, folder)

    return _start(stream, handle, folder, available_now, "hourly_rollup")


def rollup_table(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_rows(spark, f"{folder}/rollup")


# ---------------------------------------------------------------- counter alerts

ALERT_COLUMNS = [*al.ALERT_KEY, "severity", "notify_email"]


def start_counter_alerts(spark: SparkSession, landing: str, counters: DataFrame, rules: DataFrame,
                         windows: DataFrame, folder: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamJob:
    """The alert job: breaches of enabled rules, sustain, maintenance muting and cooldown, as an ``alerts`` table.

    Each batch stores its new readings, then recomputes the alert chain for the
    series those readings belong to and replaces those series' alerts.  The delivered
    rows and the stored readings of these series are each read once.
    """
    stream = read_landing_stream(spark, landing, "counter_samples", max_files_per_trigger)
    kinds = rd.catalog_kinds(counters).select("counter_id", "kind")

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings_path, alerts_path = f"{folder}/readings", f"{folder}/alerts"
        with kept_on_disk(batch) as rows:
            new = record_new_readings(spark, rows, batch_id, counters, readings_path)
            touched = new.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("readings")).checkpoint()
            counted = touched.agg(F.sum("readings")).first()[0] or 0
            _batch_report(spark, rows, batch_id, counters, counted, folder)
        if counted == 0 and was_replaced(spark, alerts_path):
            return
        watched = al.under_rules(stored(spark, readings_path, new.schema), rules)
        with kept_on_disk(watched.join(touched, SERIES, "left_semi").join(kinds, "counter_id")) as history:
            fired = al.sustained_runs(al.rule_applications(history, rules))
            muted = al.muting(fired, windows, ("severity",))
            fresh = al.with_recipient(al.kept_alerts(muted, rules), rules).select(*ALERT_COLUMNS)
            kept = current(spark, alerts_path, fresh.schema).join(touched, SERIES, "left_anti").select(*ALERT_COLUMNS)
            replace_table(spark, kept.unionByName(fresh), alerts_path)

    return _start(stream, handle, folder, available_now, "counter_alerts")


def alerts_table(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, f"{folder}/alerts").select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- collector heartbeat

SILENCE_COLUMNS = ["server_id", "silent_from", "silent_to", "silent_minutes"]


def silences(moments: DataFrame, hours: int = 6) -> DataFrame:
    """Consecutive collection moments of a server more than ``hours`` apart."""
    nb = with_neighbour(moments, ["server_id"], ["collected_at"], [])
    gap = t.micros("collected_at") - t.micros("prev_collected_at")
    return nb.filter(gap > hours * t.MICROS_PER_HOUR).select(
        "server_id", F.col("prev_collected_at").alias("silent_from"), F.col("collected_at").alias("silent_to"),
        F.floor(gap / F.lit(t.MICROS_PER_MINUTE)).cast("long").alias("silent_minutes"))


def start_collector_heartbeat(spark: SparkSession, landing: str, folder: str, hours: int = 6,
                              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamJob:
    """Silences longer than ``hours`` per server; a late row that splits a silence replaces it."""
    stream = read_landing_stream(spark, landing, "counter_samples", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        moments_path, out = f"{folder}/moments", f"{folder}/silences"
        moments = batch.select("server_id", "collected_at").distinct()
        append_new(spark, moments, moments_path, ["server_id", "collected_at"])
        servers = batch.select("server_id").distinct()  # of all rows: a stopped batch may have stored its moments already
        m = spark.read.parquet(moments_path).join(servers, "server_id", "left_semi")
        fresh = silences(m, hours)
        kept = current(spark, out, fresh.schema).join(servers, "server_id", "left_anti")
        replace_table(spark, kept.unionByName(fresh).select(*SILENCE_COLUMNS), out)

    return _start(stream, handle, folder, available_now, "collector_heartbeat")


def silences_table(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, f"{folder}/silences").select(*SILENCE_COLUMNS)


# ---------------------------------------------------------------- failed-login bursts

BURST_COLUMNS = ["server_id", "client", "burst_start", "burst_end", "failures", "alerted_at"]


def bursts_with_alert_time(failures: DataFrame, gap_seconds: int = 60, min_failures: int = 10) -> DataFrame:
    """Bursts as in the batch report, with the time of the failure that brought the burst to ``min_failures``."""
    keys = ["server_id", "client"]
    order = ["logged_at", "entry_id"]
    g = gap_groups(failures, keys, order, gap_seconds * t.MICROS_PER_SECOND, "_burst")
    g = running_total(g, keys, order, F.lit(1), "_pos")
    b = g.groupBy(*keys, "_burst").agg(
        F.min("logged_at").alias("burst_start"), F.max("logged_at").alias("burst_end"),
        F.count(F.lit(1)).alias("failures"), F.min("_pos").alias("_p0"))
    b = b.filter(F.col("failures") >= min_failures)
    nth = g.select(*keys, "_burst", "_pos", F.col("logged_at").alias("alerted_at"))
    return b.join(nth, [*keys, "_burst"]).filter(F.col("_pos") == F.col("_p0") + (min_failures - 1)).select(
        *BURST_COLUMNS)


def start_login_bursts(spark: SparkSession, landing: str, folder: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamJob:
    """Failed-login bursts as a ``bursts`` table kept current, and one row per burst in ``alerts``."""
    stream = read_landing_stream(spark, landing, "error_log", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fails_path, out, alerts_path = f"{folder}/failures", f"{folder}/bursts", f"{folder}/alerts"
        failures = login_failures(batch)
        append_new(spark, failures, fails_path, ["entry_id"])
        keys = failures.select("server_id", "client").distinct()
        f = stored(spark, fails_path, failures.schema).join(keys, ["server_id", "client"], "left_semi")
        fresh = bursts_with_alert_time(f)
        kept = current(spark, out, fresh.schema).join(keys, ["server_id", "client"], "left_anti")
        table = replace_table(spark, kept.unionByName(fresh).select(*BURST_COLUMNS), out)
        append_new(spark, table.select("server_id", "client", "burst_start", "alerted_at"), alerts_path,
                   ["server_id", "client", "burst_start"])

    return _start(stream, handle, folder, available_now, "login_bursts")


def bursts_table(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, f"{folder}/bursts").select(*BURST_COLUMNS)


# ---------------------------------------------------------------- wait deltas

def start_wait_deltas(spark: SparkSession, landing: str, folder: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamJob:
    """Wait intervals appended as snapshots land, in order of time; appended rows never change.

    Each batch continues from every pair's last snapshot, however long ago it came.  That state is
    replaced after the batch's intervals are stored: a batch that runs again after a stop finds
    either the old state and its own intervals, which it skips, or the new state and nothing to do.
    """
    stream = read_landing_stream(spark, landing, "wait_snapshots", max_files_per_trigger)
    return _start(stream, lambda batch, batch_id: append_wait_deltas(spark, batch, folder), folder, available_now, "wait_deltas")


def wait_deltas_table(spark: SparkSession, folder: str) -> DataFrame:
    return stored_wait_deltas(spark, folder)
