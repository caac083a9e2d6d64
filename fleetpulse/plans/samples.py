"""Delivery quality and the clean sample table.

Jobs here load what collectors deliver into a clean table partitioned by day,
quarantine rows that fail validation, report redeliveries, late arrivals, unknown
sources and collection gaps, keep the hourly rollup current as loads arrive, and
purge old raw readings while their rollups stay.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import time as t
from fleetpulse.operators import readings as rd
from fleetpulse.operators.sequence import with_neighbour
from fleetpulse.operators.stats import exact_percentiles_compressed
from fleetpulse.plans.counters import hourly_rollup, own_readings, store_readings
from fleetpulse.plans.sql import GAUGE_READINGS, READINGS
from fleetpulse.plans.tables import (
    append_new, current, drop_partitions, kept_on_disk, overwrite_partitions, perhaps_among, replace_table, stored, values_of,
)
from fleetpulse.session import new_work_dir
from fleetpulse.sources.schemas import COUNTER_SAMPLES
from fleetpulse.sources.tables import Store

CLEAN_COLUMNS = ["sample_id", "server_id", "counter_id", "instance", "collected_at", "value", "ingested_at", "day"]
CLEAN_SCHEMA = ("sample_id long, server_id long, counter_id int, instance string, collected_at timestamp, value double, "
                "ingested_at timestamp, day date")
QUARANTINE_COLUMNS = ["sample_id", "server_id", "counter_id", "instance_name", "collected_at", "value", "ingested_at",
                      "reason"]


# ---------------------------------------------------------------- clean table and quarantine

def clean_samples(samples: DataFrame, counters: DataFrame) -> DataFrame:
    """Valid readings, one per sample_id (earliest copy), with ``instance`` and UTC ``day``."""
    rows = rd.valid_rows(samples, counters).select(
        "sample_id", "server_id", "counter_id", "instance", "collected_at", "value", "ingested_at")
    return rd.one_per_sample(rows).withColumn("day", t.utc_date("collected_at")).select(*CLEAN_COLUMNS)


def quarantine(samples: DataFrame, counters: DataFrame) -> DataFrame:
    """Rows failing validation, one per sample_id (earliest copy), with the first rule broken."""
    bad = rd.classified(samples, counters).filter(F.col("reason").isNotNull()).select(
        "sample_id", "server_id", "counter_id", "instance", "instance_name", "collected_at", "value", "ingested_at",
        "reason")
    return rd.one_per_sample(bad).select(*QUARANTINE_COLUMNS)


def quarantine_invalid_samples(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quarantine(s.counter_samples, s.perf_counters)


QUARANTINE_SQL = """SELECT sample_id, server_id, counter_id, instance_name, collected_at AT TIME ZONE 'UTC' AS collected_at,
       value, ingested_at AT TIME ZONE 'UTC' AS ingested_at, reason
FROM (
    SELECT s.*, CASE WHEN c.counter_id IS NULL THEN 'unknown_counter' WHEN s.value IS NULL THEN 'null_value'
                     WHEN isnan(s.value) THEN 'nan_value' WHEN c.kind = 'gauge' AND s.value < 0 THEN 'negative_gauge' END
                AS reason,
           row_number() OVER (PARTITION BY s.sample_id, reason IS NULL
                              ORDER BY s.ingested_at, s.server_id, s.counter_id, coalesce(s.instance_name, ''),
                                       s.collected_at, s.value NULLS FIRST) AS rn
    FROM counter_samples s LEFT JOIN perf_counters c ON c.counter_id = s.counter_id
) WHERE reason IS NOT NULL AND rn = 1"""


def ingest_load(spark: SparkSession, landed: DataFrame, counters: DataFrame, clean_path: str,
                quarantine_path: str) -> None:
    """Load one delivery of samples into the clean table and the quarantine.

    Rows whose sample_id an earlier load has stored, on whatever day, are redeliveries and
    are left out; stored rows are never rewritten.  Rerunning a load, or rerunning after a
    stop in the middle of a write, leaves the same rows.
    """
    clean = clean_samples(landed, counters).select(*CLEAN_COLUMNS)
    bad = quarantine(landed, counters).withColumn("day", t.utc_date("collected_at")).select(*QUARANTINE_COLUMNS, "day")
    append_new(spark, clean, clean_path, ["sample_id"], ["day"])
    append_new(spark, bad, quarantine_path, ["sample_id"], ["day"])


def ingest_samples(spark: SparkSession, landing: str, counters: DataFrame, clean_path: str,
                   quarantine_path: str) -> DataFrame:
    """Read a landing folder of delivered sample files with the fixed schema and load it; returns the clean table."""
    landed = spark.read.schema(COUNTER_SAMPLES).parquet(landing)
    ingest_load(spark, landed, counters, clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def stored_samples(spark: SparkSession, path: str) -> DataFrame:
    """The clean readings below ``path`` stored so far."""
    return stored(spark, f"{path}/clean", CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def ingest_counter_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the ingest job on a store's delivered samples into fresh tables and returns the clean table."""
    s = Store(spark, folder)
    work = new_work_dir(spark, "ingest-samples")
    clean_path, bad_path = f"{work}/clean", f"{work}/quarantine"
    ingest_load(spark, s.counter_samples, s.perf_counters, clean_path, bad_path)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


CLEAN_SQL = """SELECT sample_id, server_id, counter_id, instance, collected_at, value, ingested_at, CAST(collected_at AS DATE) AS day
FROM (
    SELECT s.sample_id, s.server_id, s.counter_id, coalesce(s.instance_name, '') AS instance,
           s.collected_at AT TIME ZONE 'UTC' AS collected_at, s.value, s.ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           row_number() OVER (PARTITION BY s.sample_id ORDER BY s.ingested_at, s.server_id, s.counter_id,
               coalesce(s.instance_name, ''), s.collected_at, s.value) AS rn
    FROM counter_samples s JOIN perf_counters c ON c.counter_id = s.counter_id
    WHERE s.value IS NOT NULL AND NOT isnan(s.value) AND NOT (c.kind = 'gauge' AND s.value < 0)
) WHERE rn = 1"""


# ---------------------------------------------------------------- redeliveries, late rows, unknown sources

def redeliveries(samples: DataFrame) -> DataFrame:
    """Per server and day: rows received, distinct readings, extra copies, exact repeats and late rows.

    Rows are partitioned once by ``sample_id``; counting whole-row repeats and
    copies per sample then runs inside that partitioning, and only small per-day
    partials are shuffled again.  Grouping treats nulls and NaN as equal values.
    """
    cols = samples.columns
    late = (t.micros("ingested_at") - t.micros("collected_at")) > F.lit(t.MICROS_PER_HOUR)
    rows = samples.withColumn("day", t.utc_date("collected_at")).repartition("sample_id")
    whole = rows.groupBy(*cols, "day").agg(F.count(F.lit(1)).alias("_c"), F.count_if(late).alias("_late"))
    per_sample = whole.groupBy("server_id", "day", "sample_id").agg(
        F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_distinct"), F.sum("_late").alias("_late"))
    out = per_sample.groupBy("server_id", "day").agg(
        F.sum("_c").alias("rows_received"), F.count(F.lit(1)).alias("readings"),
        F.sum("_distinct").alias("_distinct"), F.sum("_late").alias("late_rows"))
    return out.select("server_id", "day", "rows_received", "readings",
                      (F.col("rows_received") - F.col("readings")).alias("extra_copies"),
                      (F.col("rows_received") - F.col("_distinct")).alias("exact_repeats"),
                      F.col("late_rows").cast("long").alias("late_rows"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return redeliveries(Store(spark, folder).counter_samples)


REDELIVERY_SQL = """WITH s AS (SELECT *, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS day FROM counter_samples)
SELECT server_id, day, count(*) AS rows_received, count(DISTINCT sample_id) AS readings,
       count(*) - count(DISTINCT sample_id) AS extra_copies,
       count(*) - count(DISTINCT (sample_id, counter_id, instance_name, collected_at, value, ingested_at)) AS exact_repeats,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(collected_at) > 3600e6) AS late_rows
FROM s GROUP BY server_id, day"""


def _first_copies(samples: DataFrame) -> DataFrame:
    rows = samples.withColumn("instance", rd.instance_of())
    return rd.one_per_sample(rows)


def late_arrivals(samples: DataFrame) -> DataFrame:
    """Ingestion delay per server and day over the first copy of every reading (valid or not)."""
    first = _first_copies(samples.select("sample_id", "server_id", "counter_id", "instance_name", "collected_at",
                                         "value", "ingested_at"))
    d = first.select("server_id", t.utc_date("collected_at").alias("day"),
                     t.seconds_between("ingested_at", "collected_at").alias("delay_s"))
    return exact_percentiles_compressed(
        d, ["server_id", "day"], "delay_s", [0.5, 0.99], ["p50_delay_s", "p99_delay_s"],
        extra=[F.sum("_w").alias("readings"), F.max("delay_s").alias("max_delay_s"),
               F.sum(F.when(F.col("delay_s") > 3600, F.col("_w")).otherwise(0)).alias("over_1h"),
               F.sum(F.when(F.col("delay_s") > 86400, F.col("_w")).otherwise(0)).alias("over_1d")],
    ).select("server_id", "day", "readings", "p50_delay_s", "p99_delay_s", "max_delay_s", "over_1h", "over_1d")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(Store(spark, folder).counter_samples)


_FIRST_COPIES = """first AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at, server_id, counter_id,
                                       coalesce(instance_name, ''), collected_at, value NULLS FIRST) AS rn
        FROM counter_samples s) WHERE rn = 1
)"""

LATE_ARRIVAL_SQL = f"""WITH {_FIRST_COPIES},
d AS (SELECT server_id, CAST(collected_at AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(ingested_at) - epoch_us(collected_at)) / 1e6 AS delay_s FROM first)
SELECT server_id, day, count(*) AS readings, quantile_cont(delay_s, 0.5) AS p50_delay_s,
       quantile_cont(delay_s, 0.99) AS p99_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 3600) AS over_1h, count(*) FILTER (WHERE delay_s > 86400) AS over_1d
FROM d GROUP BY server_id, day"""


def unknown(samples: DataFrame, counters: DataFrame, inventory: DataFrame) -> DataFrame:
    """Samples (first copy per sample_id) naming a server absent from the inventory or an uncatalogued counter."""
    first = _first_copies(samples.select("sample_id", "server_id", "counter_id", "instance_name", "collected_at",
                                         "value", "ingested_at"))
    servers = inventory.select("server_id").distinct().withColumn("_known_server", F.lit(True))
    cat = counters.select("counter_id").withColumn("_known_counter", F.lit(True))
    j = first.join(servers, "server_id", "left").join(cat, "counter_id", "left")
    us, uc = F.col("_known_server").isNull(), F.col("_known_counter").isNull()
    reason = F.when(us & uc, "both").when(us, "unknown_server").otherwise("unknown_counter")
    return j.filter(us | uc).groupBy("server_id", "counter_id").agg(
        F.first(reason).alias("reason"), F.count(F.lit(1)).alias("readings"),
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"))


def unknown_sources(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return unknown(s.counter_samples, s.perf_counters, s.server_inventory)


UNKNOWN_SQL = f"""WITH {_FIRST_COPIES},
f AS (SELECT f.*, f.server_id NOT IN (SELECT server_id FROM server_inventory) AS us,
             f.counter_id NOT IN (SELECT counter_id FROM perf_counters) AS uc FROM first f)
SELECT server_id, counter_id, CASE WHEN us AND uc THEN 'both' WHEN us THEN 'unknown_server' ELSE 'unknown_counter' END AS reason,
       count(*) AS readings, min(collected_at AT TIME ZONE 'UTC') AS first_seen, max(collected_at AT TIME ZONE 'UTC') AS last_seen
FROM f WHERE us OR uc GROUP BY server_id, counter_id, us, uc"""


# ---------------------------------------------------------------- collection gaps

def gaps(samples: DataFrame, factor: float = 3.0) -> DataFrame:
    """Neighbouring collection moments of a server more than ``factor`` usual intervals apart.

    The usual interval is the median difference between a server's distinct
    collection moments.  Differences come from the day-split previous-row helper,
    so one busy server is not sorted in one task.
    """
    moments = samples.select("server_id", "collected_at").distinct()
    nb = with_neighbour(moments, ["server_id"], ["collected_at"], [])
    diffs = nb.filter(F.col("prev_collected_at").isNotNull()).select(
        "server_id", F.col("prev_collected_at").alias("gap_start"), F.col("collected_at").alias("gap_end"),
        t.seconds_between("collected_at", "prev_collected_at").alias("gap_seconds"))
    med = diffs.groupBy("server_id").agg(F.percentile("gap_seconds", 0.5).alias("expected_seconds"))
    j = diffs.join(med, "server_id").filter(F.col("gap_seconds") > factor * F.col("expected_seconds"))
    return j.select("server_id", "gap_start", "gap_end", "gap_seconds", "expected_seconds",
                    (F.round(F.col("gap_seconds") / F.col("expected_seconds")) - 1).cast("long").alias("missed"))


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gaps(Store(spark, folder).counter_samples)


GAPS_SQL = """WITH m AS (SELECT DISTINCT server_id, collected_at AT TIME ZONE 'UTC' AS t FROM counter_samples),
d AS (SELECT server_id, lag(t) OVER (PARTITION BY server_id ORDER BY t) AS gap_start, t AS gap_end FROM m),
d2 AS (SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM d WHERE gap_start IS NOT NULL),
e AS (SELECT server_id, quantile_cont(gap_seconds, 0.5) AS expected_seconds FROM d2 GROUP BY 1)
SELECT server_id, gap_start, gap_end, gap_seconds, expected_seconds,
       CAST(round(gap_seconds / expected_seconds) - 1 AS BIGINT) AS missed
FROM d2 JOIN e USING (server_id) WHERE gap_seconds > 3 * expected_seconds"""


# ---------------------------------------------------------------- regular grid

def resample_grid(readings: DataFrame, step_minutes: int = 15, max_age_minutes: int = 120) -> DataFrame:
    """Every gauge series on a regular grid, carrying the last reading forward for at most ``max_age``.

    Each reading owns the grid points from itself up to the next reading of its
    series (found with the day-split next-row helper), so the grid is produced by
    exploding short ranges row by row; no series is ever gathered in one place.
    """
    step = step_minutes * t.MICROS_PER_MINUTE
    g = readings.filter(F.col("kind") == "gauge").select("sample_id", "server_id", "counter_id", "instance",
                                                          "collected_at", "value")
    order = ["collected_at", "sample_id"]
    keys = ["server_id", "counter_id", "instance"]
    nb = with_neighbour(with_neighbour(g, keys, order, []), keys, order, [], prefix="next_", direction="next")
    m = t.micros("collected_at")
    floor_m = m - F.pmod(m, F.lit(step))
    ceil_m = F.when(floor_m == m, m).otherwise(floor_m + step)
    start = F.when(F.col("prev_collected_at").isNull(), floor_m).otherwise(ceil_m)
    nm = t.micros("next_collected_at") - 1
    end = F.when(F.col("next_collected_at").isNull(), floor_m).otherwise(nm - F.pmod(nm, F.lit(step)))
    pts = nb.withColumn("_s", start).withColumn("_e", end).filter(F.col("_e") >= F.col("_s"))
    exploded = pts.withColumn("_g", F.explode(F.sequence(F.col("_s"), F.col("_e"), F.lit(step))))
    age = F.col("_g") - m
    ok = (age >= 0) & (age <= F.lit(max_age_minutes * t.MICROS_PER_MINUTE))
    return exploded.select(
        *keys, F.timestamp_micros("_g").alias("grid_at"), F.when(ok, F.col("value")).alias("value"),
        F.when(ok, age.cast("double") / 1e6).alias("age_seconds"))


GRID_SQL = f"""WITH {GAUGE_READINGS},
g AS (SELECT * FROM readings WHERE kind = 'gauge'),
last_per_time AS (SELECT server_id, counter_id, instance, collected_at, arg_max(value, sample_id) AS value FROM g GROUP BY ALL),
span AS (SELECT server_id, counter_id, instance, time_bucket(INTERVAL 15 MINUTE, min(collected_at)) AS a,
                time_bucket(INTERVAL 15 MINUTE, max(collected_at)) AS b FROM g GROUP BY ALL),
grid AS (SELECT server_id, counter_id, instance, unnest(generate_series(a, b, INTERVAL 15 MINUTE)) AS grid_at FROM span)
SELECT grid.server_id, grid.counter_id, grid.instance, grid.grid_at,
       CASE WHEN grid.grid_at - l.collected_at <= INTERVAL 2 HOUR THEN l.value END AS value,
       CASE WHEN grid.grid_at - l.collected_at <= INTERVAL 2 HOUR THEN (epoch_us(grid.grid_at) - epoch_us(l.collected_at)) / 1e6 END AS age_seconds
FROM grid ASOF LEFT JOIN last_per_time l ON l.server_id = grid.server_id AND l.counter_id = grid.counter_id
     AND l.instance = grid.instance AND l.collected_at <= grid.grid_at"""


def series_resample_grid(spark: SparkSession, folder: str) -> DataFrame:
    return resample_grid(own_readings(Store(spark, folder), kinds=["gauge"]))


# ---------------------------------------------------------------- retention

def kept_from(spark: SparkSession, purges_path: str) -> datetime.date:
    """The first day whose raw readings are kept, by the purges so far."""
    day = current(spark, purges_path, T.StructType([T.StructField("kept_from", T.DateType())])).agg(F.max("kept_from")).first()[0]
    return day or datetime.date.min


def kept_samples(spark: SparkSession, clean_path: str, purges_path: str) -> DataFrame:
    """The clean table without purged days, whose partitions are not read."""
    return spark.read.parquet(clean_path).filter(F.col("day") >= F.lit(str(kept_from(spark, purges_path))).cast("date")).select(*CLEAN_COLUMNS)


def purge_old_days(spark: SparkSession, clean_path: str, rollup_path: str, purges_path: str,
                   as_of: str = "2026-03-30 00:00:00", retention_days: int = 14) -> DataFrame:
    """Give up raw readings of days before ``as_of - retention_days``; returns the rows given up per day.

    The hourly rollup of all days not purged before is refreshed first, then the new first day
    is recorded in one small write, so a stopped purge can run again.  Rollups of purged days
    stay as they are: a reading that arrives after its day was purged changes neither table.
    No kept file is rewritten.  From then on purged days are no longer read, and their partitions
    are dropped; those of a table made by an earlier process are left for the store's owner to delete.
    """
    before = kept_from(spark, purges_path)
    cutoff = datetime.datetime.fromisoformat(as_of).date() - datetime.timedelta(days=retention_days)
    clean = spark.read.parquet(clean_path).filter(F.col("day") >= F.lit(str(before)).cast("date"))
    overwrite_partitions(hourly_rollup(clean).withColumn("day", t.utc_date("hour_start")), rollup_path, ["day"])
    if cutoff > before:
        replace_table(spark, spark.range(1).select(F.lit(cutoff).alias("kept_from")), purges_path)
    removed = clean.filter(F.col("day") < F.lit(cutoff)).groupBy("day").agg(F.count(F.lit(1)).alias("rows_removed")).checkpoint()
    drop_partitions(spark, clean_path, "day", values_of(removed, "day"))
    return removed


def retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a store's samples into fresh tables, purge days older than the retention, return what stays."""
    s = Store(spark, folder)
    work = new_work_dir(spark, "retention")
    clean_path = f"{work}/clean"
    ingest_load(spark, s.counter_samples, s.perf_counters, clean_path, f"{work}/quarantine")
    purge_old_days(spark, clean_path, f"{work}/rollup", f"{work}/purges")
    return kept_samples(spark, clean_path, f"{work}/purges")


RETENTION_SQL = f"""SELECT * FROM ({CLEAN_SQL}) WHERE day >= DATE '2026-03-16'"""


# ---------------------------------------------------------------- incremental hourly rollup

ROLLUP_COLUMNS = ["server_id", "counter_id", "instance", "hour_start", "n", "min_value", "max_value", "mean_value"]
ROLLUP_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in zip(ROLLUP_COLUMNS, [
    T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.LongType(), *[T.DoubleType()] * 3])])


def rollup_rows(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The hourly rollup table, each bucket as the latest load left it; no rows before the first valid reading."""
    rows = stored(spark, rollup_path, T.StructType([*ROLLUP_SCHEMA, T.StructField("load", T.IntegerType())]))
    values = ROLLUP_COLUMNS[4:]
    latest = rows.groupBy(*ROLLUP_COLUMNS[:4]).agg(F.max(F.struct("load", *values)).alias("_r"))
    return latest.select(*ROLLUP_COLUMNS[:4], *[F.col("_r")[c].alias(c) for c in values])


def record_new_readings(spark: SparkSession, load: DataFrame, load_id: int, counters: DataFrame,
                        readings_path: str) -> DataFrame:
    """Store the load's valid readings whose sample_id no earlier load counted, under ``load=<load_id>``.

    That partition is replaced, so recording the same load again writes the same
    rows.  Returns the recorded rows, as stored.
    """
    new = clean_samples(load, counters).withColumn("load", F.lit(load_id))
    seen = stored(spark, readings_path, new.schema).filter(F.col("load") < load_id).select("sample_id")
    fresh = new.join(perhaps_among(seen, load, ["sample_id"]), "sample_id", "left_anti")
    overwrite_partitions(fresh, readings_path, ["day", "load"])
    return stored(spark, readings_path, new.schema).filter(F.col("load") == load_id)


def refresh_rollup_hours(spark: SparkSession, new: DataFrame, load_id: int, rollup_path: str) -> int:
    """Merge newly recorded readings into their hour buckets, as the load's rows of the rollup table; returns their number.

    A bucket continues from what the latest earlier load left, so stored readings are not read again.  Other
    buckets are not written again; of a bucket's rows the latest load's counts.  A load that runs again leaves
    later loads' rows out and replaces its own rows by the same ones.
    """
    per_day = dict(new.groupBy("day").count().collect())
    if not per_day:
        return 0
    key, values = ROLLUP_COLUMNS[:4], ROLLUP_COLUMNS[4:]
    schema = T.StructType([*ROLLUP_SCHEMA, T.StructField("load", T.IntegerType()), T.StructField("day", T.DateType())])
    earlier = stored(spark, rollup_path, schema).filter((F.col("load") < load_id) & F.col("day").isin([*per_day]))
    both = hourly_rollup(new).withColumn("load", F.lit(load_id)).unionByName(earlier.drop("day"))
    own = F.col("load") == load_id
    row = lambda which, columns: F.max(F.when(which, F.struct(*columns)))
    b = both.groupBy(*key).agg(row(own, values).alias("a"), row(~own, ["load", *values]).alias("b")).filter("a is not null")
    n = F.col("a.n") + F.coalesce("b.n", F.lit(0))
    mean = F.when(F.col("b").isNull(), F.col("a.mean_value")).otherwise(
        F.col("a.mean_value") * (F.col("a.n") / n) + F.col("b.mean_value") * (F.col("b.n") / n))
    hours = b.select(*key, n.alias("n"), F.least("a.min_value", "b.min_value").alias("min_value"),
                     F.greatest("a.max_value", "b.max_value").alias("max_value"), mean.alias("mean_value"))
    overwrite_partitions(hours.withColumns({"day": t.utc_date("hour_start"), "load": F.lit(load_id)}), rollup_path, ["day", "load"])
    return sum(per_day.values())


def apply_rollup_load(spark: SparkSession, load: DataFrame, load_id: int, counters: DataFrame, readings_path: str,
                      rollup_path: str) -> int:
    """Merge one load of delivered samples into the hourly rollup; returns how many readings it added.

    New readings are recorded first (:func:`record_new_readings`), then the hours
    they touch are brought up to date.  A stop anywhere is repaired by applying the same
    load again; reapplying a load changes nothing.  What was delivered is read once, and kept on
    the executors' disks while it is compared with stored readings.
    """
    with kept_on_disk(load) as rows:
        new = record_new_readings(spark, rows, load_id, counters, readings_path)
    return refresh_rollup_hours(spark, new, load_id, rollup_path)


def daily_loads(samples: DataFrame) -> list:
    """Boundaries of the daily ingestion ranges of a delivery (one small aggregate)."""
    days = samples.select(t.unix_day("ingested_at").alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in days]


def incremental_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a store's samples as daily ingestion loads, in order, to a fresh rollup table; return it."""
    s = Store(spark, folder)
    work = new_work_dir(spark, "incremental-rollup")
    samples = s.counter_samples
    for i, d in enumerate(daily_loads(samples)):
        load = samples.filter(t.unix_day("ingested_at") == d)
        apply_rollup_load(spark, load, i, s.perf_counters, f"{work}/readings", f"{work}/rollup")
    return rollup_rows(spark, f"{work}/rollup")
