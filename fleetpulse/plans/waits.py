"""Wait statistics: cumulative snapshots to interval deltas, restarts, top waits, CPU pressure, availability.

Wait totals count from the server's start; a changed start time or a falling
total means the server restarted and the interval starts at the new start.
Idle wait types (names ending in ``_IDLE`` or starting with ``IDLE_``) are left
out of the pressure reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.sequence import with_neighbour
from fleetpulse.plans.samples import GAPS_SQL, gaps
from fleetpulse.plans.tables import append_new, continued, remember_last, stored
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

TOTALS = [("waiting_tasks", "waiting_tasks"), ("wait_time_ms", "wait_ms"), ("signal_wait_time_ms", "signal_ms")]
DELTA_COLUMNS = ["server_id", "wait_type", "interval_start", "interval_end", "waiting_tasks", "wait_ms", "signal_ms",
                 "restarted"]
DELTA_SCHEMA = ("server_id long, wait_type string, interval_start timestamp, interval_end timestamp, waiting_tasks long, "
                "wait_ms long, signal_ms long, restarted boolean, day date")


def is_idle(wait_type: Column) -> Column:
    return wait_type.endswith("_IDLE") | wait_type.startswith("IDLE_")


def wait_deltas(snapshots: DataFrame) -> DataFrame:
    """Per (server, wait type) interval deltas between consecutive snapshots; the first snapshot gives none."""
    keys = ["server_id", "wait_type"]
    cols = ["server_started_at"] + [c for c, _ in TOTALS]
    nb = with_neighbour(snapshots.select(*keys, "captured_at", *cols), keys, ["captured_at"], cols)
    fell = None
    for c, _ in TOTALS:
        f = F.col(c) < F.col("prev_" + c)
        fell = f if fell is None else (fell | f)
    restarted = (F.col("server_started_at") != F.col("prev_server_started_at")) | fell
    out = nb.filter(F.col("prev_captured_at").isNotNull()).select(
        *keys,
        F.when(restarted, F.col("server_started_at")).otherwise(F.col("prev_captured_at")).alias("interval_start"),
        F.col("captured_at").alias("interval_end"),
        *[F.when(restarted, F.col(c)).otherwise(F.col(c) - F.col("prev_" + c)).alias(n) for c, n in TOTALS],
        restarted.alias("restarted"))
    return out


def ingest_wait_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the delta job into a fresh table and returns it."""
    path = new_work_dir(spark, "wait-deltas")
    append_wait_deltas(spark, Store(spark, folder).wait_snapshots, path)
    return stored_wait_deltas(spark, path)


def append_wait_deltas(spark: SparkSession, snapshots: DataFrame, path: str) -> None:
    """Append the intervals that a load of snapshots completes, each once, whatever the loads' sizes.

    ``path`` holds the ``deltas``, partitioned by day, and the ``last`` snapshot of every pair of
    server and wait type, with which the next load continues.  Loads come in order of time.
    """
    keys = ["server_id", "wait_type"]
    load = snapshots.select(*keys, "captured_at", "server_started_at", *[c for c, _ in TOTALS])
    rows = continued(spark, load, f"{path}/last", keys, "captured_at").checkpoint()
    deltas = wait_deltas(rows).withColumn("day", t.utc_date("interval_end"))
    append_new(spark, deltas, f"{path}/deltas", [*keys, "interval_end"], ["day"], key_decides_partition=True)
    remember_last(spark, rows, f"{path}/last", keys, "captured_at")


def stored_wait_deltas(spark: SparkSession, path: str) -> DataFrame:
    """The wait intervals stored so far."""
    return stored(spark, f"{path}/deltas", DELTA_SCHEMA).select(*DELTA_COLUMNS)


WAIT_DELTAS_SQL = """WITH s AS (
    SELECT *, lag(captured_at) OVER w AS p_at, lag(server_started_at) OVER w AS p_start,
           lag(waiting_tasks) OVER w AS p_tasks, lag(wait_time_ms) OVER w AS p_wait, lag(signal_wait_time_ms) OVER w AS p_sig
    FROM wait_snapshots WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at)
), r AS (
    SELECT *, server_started_at <> p_start OR waiting_tasks < p_tasks OR wait_time_ms < p_wait OR signal_wait_time_ms < p_sig
              AS restarted FROM s WHERE p_at IS NOT NULL
)
SELECT server_id, wait_type, (CASE WHEN restarted THEN server_started_at ELSE p_at END) AT TIME ZONE 'UTC' AS interval_start,
       captured_at AT TIME ZONE 'UTC' AS interval_end,
       CASE WHEN restarted THEN waiting_tasks ELSE waiting_tasks - p_tasks END AS waiting_tasks,
       CASE WHEN restarted THEN wait_time_ms ELSE wait_time_ms - p_wait END AS wait_ms,
       CASE WHEN restarted THEN signal_wait_time_ms ELSE signal_wait_time_ms - p_sig END AS signal_ms, restarted
FROM r"""


def restarts(snapshots: DataFrame) -> DataFrame:
    """Each distinct server start time with when it was first seen, the previous start and the downtime."""
    starts = snapshots.groupBy("server_id", F.col("server_started_at").alias("started_at")).agg(
        F.min("captured_at").alias("first_seen_at"), F.max("captured_at").alias("_last_seen"))
    w = Window.partitionBy("server_id").orderBy("started_at")
    prev_start = F.lag("started_at").over(w)
    prev_last = F.lag("_last_seen").over(w)
    return starts.select(
        "server_id", "started_at", "first_seen_at", prev_start.alias("previous_started_at"),
        prev_start.isNotNull().alias("is_restart"), t.seconds_between(F.col("started_at"), prev_last).alias("downtime_s"))


def server_restarts(spark: SparkSession, folder: str) -> DataFrame:
    return restarts(Store(spark, folder).wait_snapshots)


RESTARTS_SQL = """WITH s AS (SELECT server_id, server_started_at AT TIME ZONE 'UTC' AS started_at,
                         min(captured_at AT TIME ZONE 'UTC') AS first_seen_at, max(captured_at AT TIME ZONE 'UTC') AS last_seen
                  FROM wait_snapshots GROUP BY 1, 2)
SELECT server_id, started_at, first_seen_at, lag(started_at) OVER w AS previous_started_at,
       lag(started_at) OVER w IS NOT NULL AS is_restart,
       (epoch_us(started_at) - epoch_us(lag(last_seen) OVER w)) / 1e6 AS downtime_s
FROM s WINDOW w AS (PARTITION BY server_id ORDER BY started_at)"""


def top_waits(deltas: DataFrame, k: int = 5) -> DataFrame:
    """Each server's ``k`` largest non-idle wait types per UTC day, with their share of waiting time."""
    d = deltas.filter(~is_idle(F.col("wait_type"))).withColumn("day", t.utc_date("interval_end"))
    per = d.groupBy("server_id", "day", "wait_type").agg(
        F.sum("wait_ms").alias("wait_ms"), F.sum("waiting_tasks").alias("waiting_tasks"),
        F.sum("signal_ms").alias("signal_ms"))
    day = Window.partitionBy("server_id", "day")
    ranked = per.withColumn("rank", F.row_number().over(day.orderBy(F.col("wait_ms").desc(), F.col("wait_type")))) \
        .withColumn("_total", F.sum("wait_ms").over(day))
    return ranked.filter(F.col("rank") <= k).select(
        "server_id", "day", "rank", "wait_type", "wait_ms", "waiting_tasks", "signal_ms",
        F.when(F.col("_total") != 0, F.col("wait_ms") / F.col("_total")).alias("share"),
        F.when(F.col("waiting_tasks") != 0, F.col("wait_ms") / F.col("waiting_tasks")).alias("avg_ms_per_task"))


def top_waits_daily(spark: SparkSession, folder: str) -> DataFrame:
    return top_waits(wait_deltas(Store(spark, folder).wait_snapshots))


TOP_WAITS_SQL = f"""WITH d AS ({WAIT_DELTAS_SQL}),
p AS (SELECT server_id, CAST(interval_end AS DATE) AS day, wait_type, sum(wait_ms) AS wait_ms,
             sum(waiting_tasks) AS waiting_tasks, sum(signal_ms) AS signal_ms
      FROM d WHERE NOT (wait_type LIKE '%\\_IDLE' ESCAPE '\\' OR wait_type LIKE 'IDLE\\_%' ESCAPE '\\') GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY server_id, day ORDER BY wait_ms DESC, wait_type) AS INTEGER) AS rank,
             sum(wait_ms) OVER (PARTITION BY server_id, day) AS total FROM p)
SELECT server_id, day, rank, wait_type, CAST(wait_ms AS BIGINT) AS wait_ms, CAST(waiting_tasks AS BIGINT) AS waiting_tasks,
       CAST(signal_ms AS BIGINT) AS signal_ms, CASE WHEN total <> 0 THEN wait_ms / total END AS share,
       CASE WHEN waiting_tasks <> 0 THEN wait_ms / waiting_tasks END AS avg_ms_per_task
FROM r WHERE rank <= 5"""


def signal_ratio(deltas: DataFrame) -> DataFrame:
    """Hourly share of non-idle waiting spent waiting for CPU, per server."""
    d = deltas.filter(~is_idle(F.col("wait_type")))
    g = d.groupBy("server_id", t.hour_start("interval_end").alias("hour_start")).agg(
        F.sum("wait_ms").alias("wait_ms"), F.sum("signal_ms").alias("signal_ms"))
    return g.withColumn("ratio", F.when(F.col("wait_ms") != 0, F.col("signal_ms") / F.col("wait_ms")))


def signal_wait_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return signal_ratio(wait_deltas(Store(spark, folder).wait_snapshots))


SIGNAL_SQL = f"""WITH d AS ({WAIT_DELTAS_SQL})
SELECT server_id, date_trunc('hour', interval_end) AS hour_start, CAST(sum(wait_ms) AS BIGINT) AS wait_ms,
       CAST(sum(signal_ms) AS BIGINT) AS signal_ms, CASE WHEN sum(wait_ms) <> 0 THEN sum(signal_ms) / sum(wait_ms) END AS ratio
FROM d WHERE NOT (wait_type LIKE '%\\_IDLE' ESCAPE '\\' OR wait_type LIKE 'IDLE\\_%' ESCAPE '\\') GROUP BY ALL"""


def availability(samples: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per server and UTC day from its first to last collection: seconds inside collection gaps, the
    available share of the day, and restarts that began that day."""
    g = gaps(samples)
    span = samples.groupBy("server_id").agg(F.min("collected_at").alias("_a"), F.max("collected_at").alias("_b"))
    days = span.select("server_id", F.explode(F.sequence(t.utc_date("_a"), t.utc_date("_b"))).alias("day"))
    # each gap contributes to the days it overlaps
    gd = g.select("server_id", "gap_start", "gap_end",
                  F.explode(F.sequence(t.utc_date("gap_start"), t.utc_date("gap_end"))).alias("day"))
    day_start = F.unix_date("day").cast("long") * F.lit(t.MICROS_PER_DAY)
    lo = F.greatest(t.micros("gap_start"), day_start)
    hi = F.least(t.micros("gap_end"), day_start + F.lit(t.MICROS_PER_DAY))
    overlap = gd.select("server_id", "day", (F.greatest(hi - lo, F.lit(0)).cast("double") / 1e6).alias("_s")) \
        .groupBy("server_id", "day").agg(F.sum("_s").alias("gap_seconds"))
    rs = restarts(snapshots).filter(F.col("is_restart")).groupBy(
        "server_id", t.utc_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("restarts"))
    j = days.join(overlap, ["server_id", "day"], "left").join(rs, ["server_id", "day"], "left")
    gs = F.coalesce("gap_seconds", F.lit(0.0))
    return j.select("server_id", "day", gs.alias("gap_seconds"), (1 - gs / 86400.0).alias("availability"),
                    F.coalesce("restarts", F.lit(0)).cast("long").alias("restarts"))


def server_availability(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return availability(s.counter_samples, s.wait_snapshots)


AVAILABILITY_SQL = f"""WITH g AS ({GAPS_SQL}),
span AS (SELECT server_id, CAST(min(collected_at AT TIME ZONE 'UTC') AS DATE) AS a,
                CAST(max(collected_at AT TIME ZONE 'UTC') AS DATE) AS b FROM counter_samples GROUP BY 1),
days AS (SELECT server_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
ov AS (SELECT d.server_id, d.day, sum(greatest(0, epoch_us(least(g.gap_end, d.day + INTERVAL 1 DAY))
                                       - epoch_us(greatest(g.gap_start, CAST(d.day AS TIMESTAMP))))) / 1e6 AS s
       FROM days d JOIN g ON g.server_id = d.server_id AND g.gap_start < d.day + INTERVAL 1 DAY AND g.gap_end > d.day
       GROUP BY ALL),
r AS (SELECT server_id, CAST(started_at AS DATE) AS day, count(*) AS n FROM ({RESTARTS_SQL}) WHERE is_restart GROUP BY ALL)
SELECT d.server_id, d.day, coalesce(ov.s, 0.0) AS gap_seconds, 1 - coalesce(ov.s, 0.0) / 86400 AS availability,
       coalesce(r.n, 0) AS restarts
FROM days d LEFT JOIN ov USING (server_id, day) LEFT JOIN r USING (server_id, day)"""


def wait_deviations(deltas: DataFrame, split: str = "2026-03-23 00:00:00", limit: float = 3.0) -> DataFrame:
    """Hourly waiting per wait type from ``split`` on, compared with the same hour of the week before it."""
    keys = ["server_id", "wait_type"]
    d = deltas.filter(~is_idle(F.col("wait_type"))).groupBy(*keys, t.hour_start("interval_end").alias("hour_start")).agg(
        F.sum("wait_ms").alias("_wait"), F.sum(t.seconds_between("interval_end", "interval_start")).alias("_s"))
    hours = d.filter(F.col("_s") > 0).select(
        *keys, "hour_start", (F.col("_wait") / F.col("_s")).alias("wait_ms_per_s"),
        t.iso_weekday("hour_start").alias("_day"), t.utc_hour_of_day("hour_start").alias("_hour"))
    cut, v = t.utc_timestamp(split), F.col("wait_ms_per_s")
    base = hours.filter(F.col("hour_start") < cut).groupBy(*keys, "_day", "_hour").agg(
        F.avg(v).alias("base_mean"), F.stddev_samp(v).alias("base_sd"), F.count(v).alias("base_n"), (F.min(v) < F.max(v)).alias("_varies"))
    j = hours.filter(F.col("hour_start") >= cut).join(base, [*keys, "_day", "_hour"], "left")
    z = F.when(F.col("_varies"), (v - F.col("base_mean")) / F.col("base_sd"))
    return j.withColumn("z", z).select(
        *keys, "hour_start", "wait_ms_per_s", "base_mean", "base_sd", F.coalesce("base_n", F.lit(0)).cast("long").alias("base_n"),
        "z", F.coalesce(F.col("z") > limit, F.lit(False)).alias("is_high"))


def wait_baseline_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return wait_deviations(wait_deltas(Store(spark, folder).wait_snapshots))


WAIT_BASELINE_SQL = f"""WITH d AS ({WAIT_DELTAS_SQL}),
h AS (SELECT server_id, wait_type, date_trunc('hour', interval_end) AS hour_start,
             sum(wait_ms) / (sum(epoch_us(interval_end) - epoch_us(interval_start)) / 1e6) AS v
      FROM d WHERE NOT (wait_type LIKE '%\\_IDLE' ESCAPE '\\' OR wait_type LIKE 'IDLE\\_%' ESCAPE '\\')
      GROUP BY ALL HAVING sum(epoch_us(interval_end) - epoch_us(interval_start)) > 0),
b AS (SELECT server_id, wait_type, isodow(hour_start) AS dow, hour(hour_start) AS hod, avg(v) AS base_mean,
             stddev_samp(v) AS base_sd, count(*) AS base_n, min(v) < max(v) AS varies
      FROM h WHERE hour_start < TIMESTAMP '2026-03-23' GROUP BY ALL),
z AS (SELECT h.*, b.base_mean, b.base_sd, coalesce(b.base_n, 0) AS base_n,
             CASE WHEN b.varies THEN (h.v - b.base_mean) / b.base_sd END AS z
      FROM h LEFT JOIN b ON b.server_id = h.server_id AND b.wait_type = h.wait_type AND b.dow = isodow(h.hour_start)
                        AND b.hod = hour(h.hour_start) WHERE h.hour_start >= TIMESTAMP '2026-03-23')
SELECT server_id, wait_type, hour_start, v AS wait_ms_per_s, base_mean, base_sd, base_n, z, coalesce(z > 3, false) AS is_high FROM z"""
