"""Reports over counter readings: rollups, percentiles, rates, profiles and shapes of series.

Each report has a DataFrame function (readings in, report out) and a store-level
function ``name(spark, folder)`` that reads the tables of a store folder.
Report functions take *readings*: valid rows, one per ``sample_id`` (see
:func:`store_readings`).  Aggregations are partial before their shuffle, and
ordered work per series is split by day (see ``operators.sequence``), so a busy
server or series is never processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators import readings as rd
from fleetpulse.operators.sequence import with_neighbour
from fleetpulse.operators.stats import exact_percentiles, exact_percentiles_compressed, linear_fit
from fleetpulse.plans.sql import CPU_READINGS, FREE_SPACE_READINGS, GAUGE_READINGS, RATES, READINGS
from fleetpulse.sources.tables import Store

SERIES = list(rd.SERIES)
CPU = 1  # counter id of processor busy percent
BATCH_REQUESTS = 6  # cumulative counter of batch requests
FREE_SPACE = 16  # disk free space percent


def store_readings(store: Store, kinds: list[str] | None = None, counter_ids: list[int] | None = None) -> DataFrame:
    """Valid readings of a store, one per sample_id, optionally restricted to some kinds or counters.

    The restriction applies after the dedup: a ``sample_id`` is one reading across
    all counters, so the copy that is kept does not depend on which report asks.
    A store whose clean sample table was written by the ingest job can pass that
    table to the report functions directly and skip this step.
    """
    r = rd.readings(store.counter_samples, store.perf_counters)
    if kinds is not None:
        r = r.filter(F.col("kind").isin(kinds))
    if counter_ids is not None:
        r = r.filter(F.col("counter_id").isin(counter_ids))
    return r


def _valid(store: Store, **kw) -> DataFrame:
    return store_readings(store, **kw)


def own_readings(store: Store, kinds: list[str] | None = None, counter_ids: list[int] | None = None) -> DataFrame:
    """Valid readings of some counters only, one per sample_id among *those* rows.

    For reports defined on one counter (or one kind) alone: the restriction is
    applied before the dedup, so a copy under another counter cannot hide a
    reading, and the filter reaches the Parquet scan ahead of the shuffle.
    """
    return rd.readings(store.counter_samples, store.perf_counters, kinds, counter_ids)


# ---------------------------------------------------------------- hourly rollup

def hourly_rollup(valid: DataFrame) -> DataFrame:
    """n, min, max and mean per series and UTC hour of valid rows (copies removed here)."""
    rows = valid.withColumn("hour_start", t.hour_start("collected_at"))
    one = rows
    return one.groupBy(*SERIES, "hour_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def counter_rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_rollup(_valid(Store(spark, folder)))


HOURLY_ROLLUP_SQL = f"""WITH {READINGS}
SELECT server_id, counter_id, instance, date_trunc('hour', collected_at) AS hour_start,
       count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM readings GROUP BY ALL"""


# ---------------------------------------------------------------- sliding rollup

def sliding_rollup(valid: DataFrame, width_minutes: int = 60, step_minutes: int = 15) -> DataFrame:
    """Windows ``[s, s + width)`` every ``step`` (aligned to the epoch): n, mean and max per series.

    Each series is split into days of window starts; the few readings that also count
    in windows begun the day before go to both.  A day is sorted by step-sized slices, and the last
    reading of a slice gives the windows that end before the next slice with readings.
    So readings are shuffled and sorted once, and no task holds a table of windows.
    """
    step = step_minutes * t.MICROS_PER_MINUTE
    k, per_day = width_minutes // step_minutes, max(1, t.MICROS_PER_DAY // step)
    day = lambda c: F.floor(c / F.lit(per_day))
    rows = valid.select(*SERIES, "value", F.floor(t.micros("collected_at") / F.lit(step)).alias("_slice")).withColumn(
        "_day", F.explode(F.sequence(day(F.col("_slice") - (k - 1)), day(F.col("_slice")))))
    ordered = Window.partitionBy(*SERIES, "_day").orderBy("_slice")
    windows = []
    for back in range(k):
        w = ordered.rangeBetween(-back, 0)
        windows.append(F.struct((F.col("_slice") - back).alias("start"), F.count("value").over(w).alias("n"),
                                F.avg("value").over(w).alias("mean_value"), F.max("value").over(w).alias("max_value")))
    last = rows.select(*SERIES, "_day", "_slice", F.lead("_slice").over(ordered).alias("_next"), F.array(*windows).alias("_windows"))
    found = last.filter("_next IS NULL OR _next > _slice").select(*SERIES, "_day", "_next", F.explode("_windows").alias("_w"))
    start = F.col("_w.start")
    own = (day(start) == F.col("_day")) & (F.col("_next").isNull() | (F.col("_next") >= start + k))
    return found.filter(own).select(*SERIES, F.timestamp_micros(start * F.lit(step)).alias("window_start"), "_w.*").select(
        *SERIES, "window_start", t.plus_minutes("window_start", width_minutes).alias("window_end"), "n", "mean_value", "max_value")


def counter_sliding_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_rollup(_valid(Store(spark, folder)))


SLIDING_ROLLUP_SQL = f"""WITH {READINGS},
w AS (
    SELECT r.*, time_bucket(INTERVAL 15 MINUTE, collected_at) - k * INTERVAL 15 MINUTE AS window_start
    FROM readings r, range(4) AS g(k)
)
SELECT server_id, counter_id, instance, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS n, avg(value) AS mean_value, max(value) AS max_value
FROM w GROUP BY ALL"""


# ---------------------------------------------------------------- percentiles

def daily_percentiles(valid: DataFrame) -> DataFrame:
    """Exact p50/p95/p99 and sample standard deviation per series and UTC day."""
    rows = valid.withColumn("day", t.utc_date("collected_at"))
    one = rows
    return one.groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("n"),
        *exact_percentiles("value", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]),
        F.stddev_samp("value").alias("stddev"),
    )


def counter_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return daily_percentiles(_valid(Store(spark, folder)))


PERCENTILES_SQL = f"""WITH {READINGS}
SELECT server_id, counter_id, instance, CAST(collected_at AS DATE) AS day, count(*) AS n,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
       stddev_samp(value) AS stddev
FROM readings GROUP BY ALL"""


def approx_daily_percentiles(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p95/p99 per series and day (Greenwald-Khanna sketch, rank error <= n / accuracy).

    The sketch is a partial aggregate, so memory per group is bounded by
    ``accuracy`` however many readings a series has.  ``n`` is exact.
    """
    rows = valid.withColumn("day", t.utc_date("collected_at"))
    one = rows
    arr = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return one.groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_p")
    ).select(*SERIES, "day", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def approx_counter_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_percentiles(_valid(Store(spark, folder)))


# ---------------------------------------------------------------- rates

def counter_rates_of(valid: DataFrame) -> DataFrame:
    """Per-second rate between consecutive readings of each cumulative series; a fall is a reset."""
    cum = valid.filter(F.col("kind") == "cumulative").select(
        "sample_id", *SERIES, "collected_at", "value")
    one = cum
    nb = with_neighbour(one, SERIES, ["collected_at", "sample_id"], ["value"])
    diff = F.col("value") - F.col("prev_value")
    reset = diff < 0
    seconds = t.seconds_between("collected_at", "prev_collected_at")
    delta = F.when(reset, F.col("value")).otherwise(diff)
    return nb.filter(F.col("prev_collected_at").isNotNull()).select(
        "sample_id", *SERIES, "collected_at", "prev_collected_at",
        delta.alias("delta"), seconds.alias("seconds"),
        F.when(seconds != 0, delta / seconds).alias("rate"), reset.alias("reset"),
    )


def rates(valid: DataFrame) -> DataFrame:
    return counter_rates_of(valid.withColumn("_day", t.unix_day("collected_at")))


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates(_valid(Store(spark, folder), kinds=["cumulative"]))


RATES_SQL = f"""WITH {READINGS}, {RATES}
SELECT * FROM rates"""


# ---------------------------------------------------------------- ratio counters

def ratio_values(valid: DataFrame) -> DataFrame:
    """Each ratio reading divided by its base counter read at the same moment and instance.

    The base reading of a moment is the smallest ``sample_id`` among valid base
    readings (one per sample_id) with the same server, instance and time.
    """
    moment = ["server_id", "instance", "collected_at"]
    one = valid
    ratio = one.filter(F.col("kind") == "ratio")
    base = (
        one.filter(F.col("kind") == "base")
        .groupBy(*moment, F.col("counter_id").alias("base_id"))
        .agg(F.min_by("value", "sample_id").alias("base_value"))
    )
    j = ratio.join(base, [ratio[c] == base[c] for c in moment] + [ratio["base_counter_id"] == base["base_id"]], "left")
    return j.select(
        "sample_id", ratio["server_id"], "counter_id", ratio["instance"], ratio["collected_at"], "value", "base_value",
        F.when(F.col("base_value") != 0, F.col("value") / F.col("base_value")).alias("ratio"),
    )


def ratio_counter_values(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    valid = store_readings(s, kinds=["ratio", "base"])
    kinds = rd.catalog_kinds(s.perf_counters).select("counter_id", "base_counter_id")
    return ratio_values(valid.join(kinds, "counter_id", "left"))


RATIO_SQL = f"""WITH {READINGS},
base AS (SELECT server_id, instance, collected_at, counter_id, arg_min(value, sample_id) AS base_value
         FROM readings WHERE kind = 'base' GROUP BY ALL)
SELECT r.sample_id, r.server_id, r.counter_id, r.instance, r.collected_at, r.value, b.base_value,
       CASE WHEN b.base_value <> 0 THEN r.value / b.base_value END AS ratio
FROM readings r JOIN perf_counters c ON c.counter_id = r.counter_id
LEFT JOIN base b ON b.server_id = r.server_id AND b.instance = r.instance AND b.collected_at = r.collected_at
                AND b.counter_id = c.base_counter_id
WHERE r.kind = 'ratio'"""


# ---------------------------------------------------------------- latest values

def latest(valid: DataFrame) -> DataFrame:
    """Most recent reading per series (greatest collected_at, then sample_id).

    ``max`` over a struct is idempotent, so redelivered copies need no dedup and the
    whole report is one partial aggregation.
    """
    last = F.max(F.struct("collected_at", "sample_id", "value")).alias("_last")
    return valid.groupBy(*SERIES).agg(last).select(
        *SERIES, F.col("_last.collected_at").alias("collected_at"), F.col("_last.value").alias("value"),
        F.col("_last.sample_id").alias("sample_id"))


def latest_values(spark: SparkSession, folder: str) -> DataFrame:
    return latest(_valid(Store(spark, folder)))


LATEST_SQL = f"""WITH {READINGS}
SELECT server_id, counter_id, instance, arg_max(collected_at, (collected_at, sample_id)) AS collected_at,
       arg_max(value, (collected_at, sample_id)) AS value, max(sample_id) FILTER (WHERE collected_at = mx) AS sample_id
FROM (SELECT *, max(collected_at) OVER (PARTITION BY server_id, counter_id, instance) AS mx FROM readings)
GROUP BY ALL"""


# ---------------------------------------------------------------- rolling mean

def trailing_mean(valid: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """n and mean of the same series' readings in ``[collected_at - span, collected_at]`` at every reading.

    Windows run per series and UTC day.  Readings of the last ``span`` of a day
    are copied into the next day's partition as context rows, so the first
    readings of a day still see their trailing span; context rows are not output.
    """
    span = span_seconds * t.MICROS_PER_SECOND
    base = valid.select("sample_id", *SERIES, "collected_at", "value").withColumn("_day", t.unix_day("collected_at"))
    spill = base.filter(t.unix_day(t.plus_seconds("collected_at", span_seconds)) > F.col("_day"))
    rows = base.withColumn("_ctx", F.lit(False)).unionByName(
        spill.withColumn("_day", F.col("_day") + 1).withColumn("_ctx", F.lit(True)))
    one = rows.repartition(*SERIES, "_day")
    w = Window.partitionBy(*SERIES, "_day").orderBy(t.micros("collected_at")).rangeBetween(-span, 0)
    return one.select(
        "*", F.count(F.lit(1)).over(w).alias("n"), F.avg("value").over(w).alias("mean_1h")
    ).filter(~F.col("_ctx")).select("sample_id", *SERIES, "collected_at", "value", "n", "mean_1h")


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_mean(own_readings(Store(spark, folder), kinds=["gauge"]))


ROLLING_MEAN_SQL = f"""WITH {GAUGE_READINGS}
SELECT sample_id, server_id, counter_id, instance, collected_at, value,
       count(*) OVER w AS n, avg(value) OVER w AS mean_1h
FROM readings WHERE kind = 'gauge'
WINDOW w AS (PARTITION BY server_id, counter_id, instance ORDER BY collected_at
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)"""


# ---------------------------------------------------------------- top-k

def top_k(valid: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest readings per server; equal values rank the lower sample_id first.

    ``row_number() <= k`` is planned as a window group limit: each map task keeps
    only its top ``k`` per server before the shuffle, so a busy server sends
    ``k`` rows per task, not all its readings.
    """
    one = valid.select("sample_id", "server_id", "collected_at", "value")
    w = Window.partitionBy("server_id").orderBy(F.col("value").desc(), F.col("sample_id").asc())
    ranked = one.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("server_id", "rank", "sample_id", "collected_at", "value")


def top_k_samples(spark: SparkSession, folder: str) -> DataFrame:
    return top_k(own_readings(Store(spark, folder), counter_ids=[CPU]))


TOP_K_SQL = f"""WITH {CPU_READINGS}
SELECT * FROM (
    SELECT server_id, CAST(row_number() OVER (PARTITION BY server_id ORDER BY value DESC, sample_id) AS INTEGER) AS rank,
           sample_id, collected_at, value
    FROM readings WHERE counter_id = 1
) WHERE rank <= 3"""


# ---------------------------------------------------------------- histogram

def cpu_histogram(valid: DataFrame, bins: int = 10, width: float = 10.0) -> DataFrame:
    """Counts per server over fixed bins ``[b * width, (b + 1) * width)``; the last bin is open-ended.

    Every bin of every server is output, empty ones with 0: per server, one row of
    bin counts is built by partial aggregation and then unpivoted.
    """
    one = valid.select("sample_id", "server_id", "value")
    b = F.least(F.floor(F.col("value") / width), F.lit(bins - 1)).cast("int")
    counts = one.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(b == i).alias(f"_b{i}") for i in range(bins)])
    stack = "stack({}, {}) as (bin, n)".format(bins, ", ".join(f"{i}, _b{i}" for i in range(bins)))
    return counts.selectExpr("server_id", "_total", stack).select(
        "server_id", F.col("bin").cast("int").alias("bin"), (F.col("bin") * width).cast("double").alias("bin_low"),
        F.col("n").cast("long").alias("n"), (F.col("n") / F.col("_total")).alias("share"))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return cpu_histogram(own_readings(Store(spark, folder), counter_ids=[CPU]))


HISTOGRAM_SQL = f"""WITH {CPU_READINGS},
c AS (SELECT server_id, CAST(least(floor(value / 10), 9) AS INTEGER) AS bin FROM readings WHERE counter_id = 1),
s AS (SELECT server_id, count(*) AS total FROM c GROUP BY 1),
g AS (SELECT s.server_id, CAST(b.bin AS INTEGER) AS bin, s.total FROM s, range(10) AS b(bin))
SELECT g.server_id, g.bin, CAST(g.bin * 10 AS DOUBLE) AS bin_low, count(c.bin) AS n, count(c.bin) / g.total AS share
FROM g LEFT JOIN c ON c.server_id = g.server_id AND c.bin = g.bin GROUP BY g.server_id, g.bin, g.total"""


# ---------------------------------------------------------------- hour-of-week profile

def hour_of_week(valid: DataFrame) -> DataFrame:
    one = valid.select("sample_id", "server_id", "collected_at", "value")
    return one.groupBy(
        "server_id", t.iso_weekday("collected_at").alias("weekday"), t.utc_hour_of_day("collected_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"), F.max("value").alias("max_value"))


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hour_of_week(own_readings(Store(spark, folder), counter_ids=[CPU]))


HOUR_OF_WEEK_SQL = f"""WITH {CPU_READINGS}
SELECT server_id, CAST(isodow(collected_at) AS INTEGER) AS weekday, CAST(hour(collected_at) AS INTEGER) AS hour,
       count(*) AS n, avg(value) AS mean_value, max(value) AS max_value
FROM readings WHERE counter_id = 1 GROUP BY ALL"""


# ---------------------------------------------------------------- week over week

def daily_means(valid: DataFrame) -> DataFrame:
    rows = valid.withColumn("day", t.utc_date("collected_at"))
    one = rows
    return one.groupBy(*SERIES, "day").agg(F.avg("value").alias("mean_value"))


def week_over_week_of(valid: DataFrame) -> DataFrame:
    """Daily mean per series against the same series' mean seven days earlier."""
    daily = daily_means(valid)
    prev = daily.select(*SERIES, F.date_add("day", 7).alias("day"), F.col("mean_value").alias("prev_mean"))
    j = daily.join(prev, [*SERIES, "day"], "left")
    return j.select(*SERIES, "day", "mean_value", "prev_mean",
                    F.when(F.col("prev_mean") != 0, (F.col("mean_value") - F.col("prev_mean")) / F.col("prev_mean") * 100)
                    .alias("change_pct"))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return week_over_week_of(own_readings(Store(spark, folder), kinds=["gauge"]))


WEEK_OVER_WEEK_SQL = f"""WITH {GAUGE_READINGS},
d AS (SELECT server_id, counter_id, instance, CAST(collected_at AS DATE) AS day, avg(value) AS mean_value
      FROM readings WHERE kind = 'gauge' GROUP BY ALL)
SELECT d.*, p.mean_value AS prev_mean,
       CASE WHEN p.mean_value <> 0 THEN (d.mean_value - p.mean_value) / p.mean_value * 100 END AS change_pct
FROM d LEFT JOIN d p ON p.server_id = d.server_id AND p.counter_id = d.counter_id AND p.instance = d.instance
                     AND p.day = d.day - 7"""


# ---------------------------------------------------------------- downsample

def downsample(valid: DataFrame, hours: int = 6) -> DataFrame:
    """First, last, min, max and count per series and ``hours``-wide bucket, for charting."""
    rows = valid.withColumn("bucket_start", t.floor_to("collected_at", hours * t.MICROS_PER_HOUR))
    one = rows
    return one.groupBy(*SERIES, "bucket_start").agg(
        F.min(F.struct("collected_at", "sample_id", "value")).alias("_f"),
        F.max(F.struct("collected_at", "sample_id", "value")).alias("_l"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n"),
    ).select(*SERIES, "bucket_start", F.col("_f.collected_at").alias("first_at"), F.col("_f.value").alias("first_value"),
             F.col("_l.collected_at").alias("last_at"), F.col("_l.value").alias("last_value"),
             "min_value", "max_value", "n")


def downsample_for_charts(spark: SparkSession, folder: str) -> DataFrame:
    return downsample(_valid(Store(spark, folder)))


DOWNSAMPLE_SQL = f"""WITH {READINGS}
SELECT server_id, counter_id, instance, time_bucket(INTERVAL 6 HOUR, collected_at) AS bucket_start,
       arg_min(collected_at, (collected_at, sample_id)) AS first_at, arg_min(value, (collected_at, sample_id)) AS first_value,
       arg_max(collected_at, (collected_at, sample_id)) AS last_at, arg_max(value, (collected_at, sample_id)) AS last_value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS n
FROM readings GROUP BY ALL"""


# ---------------------------------------------------------------- wide pivot

PIVOT_COUNTERS = [(1, "cpu_busy_pct"), (2, "available_mb"), (3, "page_life_s"), (9, "user_connections"),
                  (17, "grants_pending"), (18, "blocked_processes")]


def pivot_wide(valid: DataFrame) -> DataFrame:
    """One row per server and collection moment with main gauges as columns (smallest sample_id wins).

    ``min`` over (sample_id, value) is idempotent, so copies need no dedup.
    """
    cid = F.col("counter_id")
    aggs = [F.min(F.when(cid == c, F.struct("sample_id", "value")))["value"].alias(n) for c, n in PIVOT_COUNTERS]
    return valid.groupBy("server_id", "collected_at").agg(*aggs)


def counter_pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_wide(_valid(Store(spark, folder), counter_ids=[c for c, _ in PIVOT_COUNTERS]))


PIVOT_SQL = f"""WITH {READINGS}
SELECT server_id, collected_at,
       arg_min(value, sample_id) FILTER (WHERE counter_id = 1) AS cpu_busy_pct,
       arg_min(value, sample_id) FILTER (WHERE counter_id = 2) AS available_mb,
       arg_min(value, sample_id) FILTER (WHERE counter_id = 3) AS page_life_s,
       arg_min(value, sample_id) FILTER (WHERE counter_id = 9) AS user_connections,
       arg_min(value, sample_id) FILTER (WHERE counter_id = 17) AS grants_pending,
       arg_min(value, sample_id) FILTER (WHERE counter_id = 18) AS blocked_processes
FROM readings WHERE counter_id IN (1, 2, 3, 9, 17, 18) GROUP BY ALL"""


# ---------------------------------------------------------------- suggested thresholds

def thresholds(valid: DataFrame, start: str = "2026-03-16 00:00:00", end: str = "2026-03-30 00:00:00",
               min_readings: int = 20, q: float = 0.995, factor: float = 1.1) -> DataFrame:
    """Per-series alert threshold ``factor`` x the exact ``q`` percentile of readings in ``[start, end)``."""
    c = F.col("collected_at")
    rows = valid.filter((c >= t.utc_timestamp(start)) & (c < t.utc_timestamp(end)))
    rows = rows.withColumn("_day", t.unix_day("collected_at"))
    one = rows
    per = one.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), F.percentile("value", q).alias("p99_5"))
    per = per.filter(F.col("n") >= min_readings).withColumn("high_threshold", F.col("p99_5") * factor)
    above = one.join(per.select(*SERIES, "high_threshold"), SERIES).filter(F.col("value") > F.col("high_threshold"))
    counts = above.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("breaches_past"))
    return per.join(counts, SERIES, "left").select(
        *SERIES, "n", "p99_5", "high_threshold", F.coalesce("breaches_past", F.lit(0)).cast("long").alias("breaches_past"))


def suggested_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds(own_readings(Store(spark, folder), kinds=["gauge"]))


THRESHOLDS_SQL = f"""WITH {GAUGE_READINGS},
r AS (SELECT * FROM readings WHERE kind = 'gauge' AND collected_at >= TIMESTAMP '2026-03-16' AND collected_at < TIMESTAMP '2026-03-30'),
p AS (SELECT server_id, counter_id, instance, count(*) AS n, quantile_cont(value, 0.995) AS p99_5 FROM r GROUP BY ALL HAVING count(*) >= 20)
SELECT p.server_id, p.counter_id, p.instance, p.n, p.p99_5, p.p99_5 * 1.1 AS high_threshold,
       (SELECT count(*) FROM r WHERE r.server_id = p.server_id AND r.counter_id = p.counter_id AND r.instance = p.instance
        AND r.value > p.p99_5 * 1.1) AS breaches_past
FROM p"""


# ---------------------------------------------------------------- fleet top servers

def top_servers(valid: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` servers with the highest p95 CPU (ties to the smaller server_id)."""
    rows = valid.withColumn("day", t.utc_date("collected_at"))
    one = rows.select("sample_id", "server_id", "day", "value")
    per = one.groupBy("day", "server_id").agg(F.percentile("value", 0.95).alias("p95"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day").orderBy(F.col("p95").desc(), F.col("server_id"))
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "day", "rank", "server_id", "p95", "n")


def fleet_top_servers(spark: SparkSession, folder: str) -> DataFrame:
    return top_servers(own_readings(Store(spark, folder), counter_ids=[CPU]))


TOP_SERVERS_SQL = f"""WITH {CPU_READINGS},
p AS (SELECT CAST(collected_at AS DATE) AS day, server_id, quantile_cont(value, 0.95) AS p95, count(*) AS n
      FROM readings WHERE counter_id = 1 GROUP BY ALL)
SELECT day, rank, server_id, p95, n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY p95 DESC, server_id) AS INTEGER) AS rank FROM p
) WHERE rank <= 10"""


# ---------------------------------------------------------------- forecasts of free space

def free_space_trend(valid: DataFrame, origin: str = "2026-03-02 00:00:00", low: float = 10.0) -> DataFrame:
    """Straight-line trend of each disk volume's free-space percent and when it reaches ``low``.

    The fit is made of moment aggregates, so it is a partial aggregation per
    volume after a dedup inside (volume, day) partitions.
    """
    origin_us = t.utc_micros(origin)
    rows = valid.withColumn("_day", t.unix_day("collected_at"))
    one = rows.withColumn(
        "_t", (t.micros("collected_at") - F.lit(origin_us)) / F.lit(float(t.MICROS_PER_DAY)))
    fit = one.groupBy("server_id", "instance").agg(
        *linear_fit("_t", "value"), F.max(F.struct("collected_at", "sample_id", "value")).alias("_last"))
    low_t = (F.lit(low) - F.col("intercept")) / F.col("slope")
    return fit.filter(F.col("n") >= 3).select(
        "server_id", "instance", "n", F.col("slope").alias("slope_pct_per_day"), F.col("intercept").alias("intercept_pct"),
        "r2", F.col("_last.value").alias("last_value"),
        F.when(F.col("slope") < 0, t.timestamp_or_null(low_t * t.MICROS_PER_DAY + origin_us))
        .alias("low_at"))


def volume_free_space_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return free_space_trend(own_readings(Store(spark, folder), counter_ids=[FREE_SPACE]))


FREE_SPACE_SQL = f"""WITH {FREE_SPACE_READINGS},
r AS (SELECT *, (epoch_us(collected_at) - epoch_us(TIMESTAMP '2026-03-02')) / 86400e6 AS t FROM readings WHERE counter_id = 16)
SELECT server_id, instance, count(*) AS n, regr_slope(value, t) AS slope_pct_per_day, regr_intercept(value, t) AS intercept_pct,
       CASE WHEN var_pop(value) > 0 THEN regr_r2(value, t) END AS r2, arg_max(value, (collected_at, sample_id)) AS last_value,
       CASE WHEN regr_slope(value, t) < 0 THEN make_timestamp(CAST(epoch_us(TIMESTAMP '2026-03-02')
            + (10 - regr_intercept(value, t)) / regr_slope(value, t) * 86400e6 AS BIGINT)) END AS low_at
FROM r GROUP BY ALL HAVING count(*) >= 3"""


# ---------------------------------------------------------------- baseline deviations

def hourly_means(valid: DataFrame) -> DataFrame:
    return hourly_rollup(valid).select(*SERIES, "hour_start", "mean_value")


def deviations(valid: DataFrame, split: str = "2026-03-23 00:00:00", z_limit: float = 3.0) -> DataFrame:
    """Test hours (from ``split`` on) whose mean is more than ``z_limit`` baseline deviations from the
    series' hour-of-day baseline (hours before ``split``)."""
    hourly = hourly_means(valid).withColumn("_hod", t.utc_hour_of_day("hour_start"))
    cut = t.utc_timestamp(split)
    base = hourly.filter(F.col("hour_start") < cut).groupBy(*SERIES, "_hod").agg(
        F.avg("mean_value").alias("base_mean"), F.stddev_samp("mean_value").alias("base_sd"),
        F.count(F.lit(1)).alias("base_n"))
    test = hourly.filter(F.col("hour_start") >= cut)
    j = test.join(base, [*SERIES, "_hod"], "left")
    z = F.when((F.col("base_n") > 1) & (F.col("base_sd") != 0),
               (F.col("mean_value") - F.col("base_mean")) / F.col("base_sd"))
    return j.withColumn("z", z).filter(F.abs("z") > z_limit).select(
        *SERIES, "hour_start", "mean_value", "base_mean", "base_sd", "base_n", "z")


def baseline_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return deviations(_valid(Store(spark, folder), kinds=["gauge"]))


BASELINE_SQL = f"""WITH {READINGS},
h AS (SELECT server_id, counter_id, instance, date_trunc('hour', collected_at) AS hour_start, avg(value) AS mean_value
      FROM readings WHERE kind = 'gauge' GROUP BY ALL),
b AS (SELECT server_id, counter_id, instance, hour(hour_start) AS hod, avg(mean_value) AS base_mean,
             stddev_samp(mean_value) AS base_sd, count(*) AS base_n
      FROM h WHERE hour_start < TIMESTAMP '2026-03-23' GROUP BY ALL),
z AS (SELECT h.*, b.base_mean, b.base_sd, b.base_n,
             CASE WHEN b.base_n > 1 AND b.base_sd <> 0 THEN (h.mean_value - b.base_mean) / b.base_sd END AS z
      FROM h LEFT JOIN b ON b.server_id = h.server_id AND b.counter_id = h.counter_id AND b.instance = h.instance
                         AND b.hod = hour(h.hour_start)
      WHERE h.hour_start >= TIMESTAMP '2026-03-23')
SELECT * FROM z WHERE abs(z) > 3"""


# ---------------------------------------------------------------- correlation

def cpu_batch_correlation(valid: DataFrame) -> DataFrame:
    """Pearson correlation per server of hourly mean CPU and hourly mean batch-request rate."""
    cpu = valid.filter(F.col("counter_id") == CPU).withColumn("hour_start", t.hour_start("collected_at"))
    cpu = cpu.select("sample_id", "server_id", "hour_start", "value")
    x = cpu.groupBy("server_id", "hour_start").agg(F.avg("value").alias("x"))
    r = rates(valid.filter(F.col("counter_id") == BATCH_REQUESTS))
    y = r.filter(F.col("rate").isNotNull()).groupBy("server_id", t.hour_start("collected_at").alias("hour_start")).agg(
        F.avg("rate").alias("y"))
    j = x.join(y, ["server_id", "hour_start"])
    g = j.groupBy("server_id").agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("_c"),
                                   F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    return g.select("server_id", "n", F.when((F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_c"))
                    .alias("corr"))


def counter_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return cpu_batch_correlation(_valid(Store(spark, folder), counter_ids=[CPU, BATCH_REQUESTS]))


CORRELATION_SQL = f"""WITH {READINGS}, {RATES},
x AS (SELECT server_id, date_trunc('hour', collected_at) AS h, avg(value) AS x FROM readings WHERE counter_id = 1 GROUP BY ALL),
y AS (SELECT server_id, date_trunc('hour', collected_at) AS h, avg(rate) AS y FROM rates
      WHERE counter_id = 6 AND rate IS NOT NULL GROUP BY ALL),
j AS (SELECT x.server_id, x.x, y.y FROM x JOIN y USING (server_id, h))
SELECT server_id, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM j GROUP BY 1"""
