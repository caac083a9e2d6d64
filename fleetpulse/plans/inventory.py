"""The server dimension: current servers, version history, as-of attributes, silent servers, fleet cube,
and what an upgrade did to a server.

The inventory feed reports a server again whenever something about it changes.
Versions are normalised (host name, environment and owner address trimmed and
lower-cased), exact repeats count once, and versions with the same report time
are resolved by the greater product version, then host name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.intervals import points_in_intervals
from fleetpulse.plans.counters import CPU, own_readings, store_readings
from fleetpulse.plans.sql import CPU_READINGS, READINGS
from fleetpulse.plans.tables import current, replace_table
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

CURRENT_COLUMNS = ["server_id", "reported_at", "host_name", "instance_name", "environment", "product_version",
                   "edition", "cpu_cores", "memory_mb", "time_zone", "owner_email", "monitoring_enabled"]
_RAW = ["reported_at", "product_version", "host_name", "instance_name", "environment", "edition", "cpu_cores",
        "memory_mb", "time_zone", "owner_email", "monitoring_enabled", "is_deleted"]


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def versions(feed: DataFrame) -> DataFrame:
    """One raw version per (server_id, reported_at): the greatest (product_version, host_name, ...) wins.

    ``max`` over a struct ordered by the tie rule is a partial aggregate and
    absorbs exact repeats.
    """
    best = F.max(F.struct(*[F.col(c) for c in _RAW])).alias("_v")
    return feed.groupBy("server_id", "reported_at").agg(best).select(
        "server_id", *[F.col("_v")[c].alias(c) for c in _RAW])


def normalised(v: DataFrame) -> DataFrame:
    return (v.withColumn("host_name", _norm("host_name")).withColumn("environment", _norm("environment"))
            .withColumn("owner_email", _norm("owner_email")))


def current_servers(feed: DataFrame) -> DataFrame:
    """Latest version per server, servers whose latest version is deleted removed."""
    best = F.max(F.struct(*[F.col(c) for c in _RAW])).alias("_v")
    latest = feed.groupBy("server_id").agg(best).select("server_id", *[F.col("_v")[c].alias(c) for c in _RAW])
    return normalised(latest.filter(~F.col("is_deleted"))).select(*CURRENT_COLUMNS)


def merge_server_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Merges a store's inventory feed into a fresh table of current servers and returns it."""
    work = new_work_dir(spark, "inventory")
    merge_inventory_load(spark, Store(spark, folder).server_inventory, f"{work}/state", f"{work}/current")
    return current(spark, f"{work}/current")


def merge_inventory_load(spark: SparkSession, load: DataFrame, state_path: str, current_path: str) -> None:
    """Apply one load of the inventory feed.

    ``state_path`` keeps the latest raw version of every server, deleted ones
    included, so a server deleted in one load is not brought back by an older
    version in a later one; ``current_path`` is rewritten from it.  Applying a load
    twice, or loads in any grouping, gives the same tables.
    """
    feed = load.select("server_id", *_RAW)
    feed = feed.unionByName(current(spark, state_path, feed.schema))
    best = F.max(F.struct(*[F.col(c) for c in _RAW])).alias("_v")
    state = feed.groupBy("server_id").agg(best).select("server_id", *[F.col("_v")[c].alias(c) for c in _RAW])
    state = replace_table(spark, state, state_path)
    replace_table(spark, normalised(state.filter(~F.col("is_deleted"))).select(*CURRENT_COLUMNS), current_path)


MERGE_INVENTORY_SQL = """SELECT server_id, reported_at AT TIME ZONE 'UTC' AS reported_at, lower(trim(host_name)) AS host_name,
       instance_name, lower(trim(environment)) AS environment, product_version, edition, cpu_cores, memory_mb, time_zone,
       lower(trim(owner_email)) AS owner_email, monitoring_enabled
FROM (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY reported_at DESC, product_version DESC, host_name DESC) AS rn
      FROM server_inventory)
WHERE rn = 1 AND NOT is_deleted"""


def history(feed: DataFrame) -> DataFrame:
    """Each kept version with ``valid_from``/``valid_to`` (next version's report time, null for the last)."""
    v = normalised(versions(feed))
    w = Window.partitionBy("server_id").orderBy("reported_at")
    nxt = F.lead("reported_at").over(w)
    return v.select(
        "server_id", F.col("reported_at").alias("valid_from"), nxt.alias("valid_to"), "host_name", "environment",
        "product_version", "cpu_cores", "memory_mb", "owner_email", "monitoring_enabled", "is_deleted",
        (nxt.isNull() & ~F.col("is_deleted")).alias("is_current"))


def server_inventory_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merges a store's inventory feed into a fresh versioned dimension and returns it."""
    work = new_work_dir(spark, "inventory-history")
    merge_history_load(spark, Store(spark, folder).server_inventory, f"{work}/history", f"{work}/versions")
    return current(spark, f"{work}/history")


def merge_history_load(spark: SparkSession, load: DataFrame, history_path: str, raw_path: str) -> None:
    """Add a load's versions to the versioned dimension, closing the interval of the version before each."""
    feed = load.select("server_id", *_RAW)
    feed = feed.unionByName(current(spark, raw_path, feed.schema))
    raw = replace_table(spark, versions(feed), raw_path)
    replace_table(spark, history(raw), history_path)


HISTORY_SQL = """WITH v AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id, reported_at
                                                ORDER BY product_version DESC, host_name DESC) AS rn
                   FROM server_inventory) WHERE rn = 1
)
SELECT server_id, reported_at AT TIME ZONE 'UTC' AS valid_from,
       lead(reported_at AT TIME ZONE 'UTC') OVER (PARTITION BY server_id ORDER BY reported_at) AS valid_to,
       lower(trim(host_name)) AS host_name, lower(trim(environment)) AS environment, product_version, cpu_cores,
       memory_mb, lower(trim(owner_email)) AS owner_email, monitoring_enabled, is_deleted,
       (lead(reported_at) OVER (PARTITION BY server_id ORDER BY reported_at)) IS NULL AND NOT is_deleted AS is_current
FROM v"""


def as_of_inventory(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Every reading with the version of its server valid when it was taken (null columns before the first).

    The version intervals are a small table (a few rows per server); the join is
    an equi-join on ``server_id`` with the interval as its condition, so each
    reading meets only its own server's few versions.
    """
    h = history(feed).select(F.col("server_id").alias("_s"), "valid_from", "valid_to", "host_name", "environment",
                             "product_version")
    r = readings.select("sample_id", "server_id", "collected_at")
    cond = ((r["server_id"] == h["_s"]) & (h["valid_from"] <= r["collected_at"])
            & (h["valid_to"].isNull() | (r["collected_at"] < h["valid_to"])))
    return r.join(h, cond, "left").select("sample_id", "server_id", "collected_at",
                                          F.col("valid_from").alias("version_from"), "host_name", "environment",
                                          "product_version")


def samples_asof_inventory(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return as_of_inventory(store_readings(s), s.server_inventory)


ASOF_SQL = f"""WITH {READINGS},
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id, reported_at
                                                  ORDER BY product_version DESC, host_name DESC) AS rn
                     FROM server_inventory) WHERE rn = 1)
SELECT r.sample_id, r.server_id, r.collected_at, v.reported_at AT TIME ZONE 'UTC' AS version_from,
       lower(trim(v.host_name)) AS host_name, lower(trim(v.environment)) AS environment, v.product_version
FROM readings r ASOF LEFT JOIN v ON v.server_id = r.server_id AND v.reported_at AT TIME ZONE 'UTC' <= r.collected_at"""


def silent(readings: DataFrame, feed: DataFrame, as_of: str = "2026-03-30 00:00:00", hours: int = 24) -> DataFrame:
    """Monitored current servers with no valid reading in the ``hours`` before ``as_of``."""
    cut = t.utc_timestamp(as_of)
    last = readings.filter(F.col("collected_at") < cut).groupBy("server_id").agg(
        F.max("collected_at").alias("last_collected_at"))
    cur = current_servers(feed).filter(F.col("monitoring_enabled")).select("server_id", "host_name")
    j = cur.join(last, "server_id", "left")
    limit = F.timestamp_micros(t.micros(cut) - F.lit(hours * t.MICROS_PER_HOUR))
    return j.filter(F.col("last_collected_at").isNull() | (F.col("last_collected_at") < limit)).select(
        "server_id", "host_name", "last_collected_at",
        (t.seconds_between(cut, "last_collected_at") / 3600.0).alias("hours_silent"))


def silent_servers(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return silent(store_readings(s), s.server_inventory)


SILENT_SQL = f"""WITH {READINGS},
cur AS ({MERGE_INVENTORY_SQL}),
last AS (SELECT server_id, max(collected_at) AS last_collected_at FROM readings
         WHERE collected_at < TIMESTAMP '2026-03-30' GROUP BY 1)
SELECT c.server_id, c.host_name, l.last_collected_at,
       (epoch_us(TIMESTAMP '2026-03-30') - epoch_us(l.last_collected_at)) / 3600e6 AS hours_silent
FROM cur c LEFT JOIN last l USING (server_id)
WHERE c.monitoring_enabled AND (l.last_collected_at IS NULL OR l.last_collected_at < TIMESTAMP '2026-03-29')"""


def fleet_cube(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Daily CPU by (environment, product version), per environment, and fleet-wide, as grouping sets."""
    cur = current_servers(feed).select("server_id", "environment", "product_version")
    r = readings.filter(F.col("counter_id") == CPU).select("server_id", "collected_at", "value").join(
        cur, "server_id", "left").select(
        "server_id", "value", t.utc_date("collected_at").alias("day"),
        F.coalesce("environment", F.lit("unknown")).alias("environment"),
        F.coalesce("product_version", F.lit("unknown")).alias("product_version"))
    sets = [["environment", "product_version", "day"], ["environment", "day"], ["day"]]
    g = r.groupingSets(sets, "environment", "product_version", "day").agg(
        F.grouping("environment").alias("_ge"), F.grouping("product_version").alias("_gv"), F.count_distinct("server_id").alias("servers"), F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"))
    level = F.when(F.col("_ge") == 1, "all").when(F.col("_gv") == 1, "env").otherwise("env_version")
    return g.select(level.alias("level"), "environment", "product_version", "day", "servers", "readings",
                    "mean_value", "max_value")


def fleet_rollup_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return fleet_cube(own_readings(s, counter_ids=[CPU]), s.server_inventory)


FLEET_CUBE_SQL = f"""WITH {CPU_READINGS},
cur AS ({MERGE_INVENTORY_SQL}),
r AS (SELECT r.server_id, r.value, CAST(r.collected_at AS DATE) AS day, coalesce(c.environment, 'unknown') AS environment,
             coalesce(c.product_version, 'unknown') AS product_version
      FROM readings r LEFT JOIN cur c USING (server_id) WHERE r.counter_id = 1)
SELECT CASE grouping(environment, product_version) WHEN 0 THEN 'env_version' WHEN 1 THEN 'env' ELSE 'all' END AS level,
       environment, product_version, day, count(DISTINCT server_id) AS servers, count(*) AS readings,
       avg(value) AS mean_value, max(value) AS max_value
FROM r GROUP BY GROUPING SETS ((environment, product_version, day), (environment, day), (day))"""


def version_impact(readings: DataFrame, feed: DataFrame, days: int = 7) -> DataFrame:
    """Gauge series of a server in the ``days`` before and after each change of its product version.

    Upgrades are few; each is listed under the days around it, and readings meet it there.
    """
    w = Window.partitionBy("server_id").orderBy("valid_from")
    versions_ = history(feed).select("server_id", F.col("valid_from").alias("upgraded_at"), F.col("product_version").alias("new_version"),
                                     F.lag("product_version").over(w).alias("old_version"), F.lag("valid_from").over(w).alias("_before"))
    span = days * t.MICROS_PER_DAY
    upgrades = versions_.filter(F.col("_before").isNotNull() & ~F.col("old_version").eqNullSafe(F.col("new_version"))).drop("_before").withColumns(
        {"_from": F.timestamp_micros(t.micros("upgraded_at") - span), "_to": F.timestamp_micros(t.micros("upgraded_at") + span - 1)})
    near = points_in_intervals(readings.select("server_id", "counter_id", "instance", "collected_at", "value"), upgrades,
                               ["server_id"], "collected_at", "_from", "_to", t.MICROS_PER_DAY)
    before, after = F.col("collected_at") < F.col("upgraded_at"), F.col("collected_at") >= F.col("upgraded_at")
    g = near.groupBy("server_id", "upgraded_at", "old_version", "new_version", "counter_id", "instance").agg(
        F.count_if(before).alias("before_n"), F.count_if(after).alias("after_n"),
        F.avg(F.when(before, F.col("value"))).alias("before_mean"), F.avg(F.when(after, F.col("value"))).alias("after_mean"))
    change = F.when(F.col("before_mean") != 0, (F.col("after_mean") - F.col("before_mean")) / F.col("before_mean") * 100)
    return g.filter((F.col("before_n") > 0) & (F.col("after_n") > 0)).withColumn("change_pct", change)


def upgrade_impact(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return version_impact(store_readings(s, kinds=["gauge"]), s.server_inventory)


UPGRADE_SQL = f"""WITH {READINGS},
u AS (SELECT * FROM (SELECT server_id, valid_from AS upgraded_at, product_version AS new_version,
                            lag(product_version) OVER w AS old_version, lag(valid_from) OVER w AS prior
                     FROM ({HISTORY_SQL}) WINDOW w AS (PARTITION BY server_id ORDER BY valid_from))
      WHERE prior IS NOT NULL AND old_version IS DISTINCT FROM new_version),
g AS (SELECT u.server_id, u.upgraded_at, u.old_version, u.new_version, r.counter_id, r.instance,
             count(*) FILTER (WHERE r.collected_at < u.upgraded_at) AS before_n,
             count(*) FILTER (WHERE r.collected_at >= u.upgraded_at) AS after_n,
             avg(r.value) FILTER (WHERE r.collected_at < u.upgraded_at) AS before_mean,
             avg(r.value) FILTER (WHERE r.collected_at >= u.upgraded_at) AS after_mean
      FROM u JOIN readings r ON r.server_id = u.server_id AND r.kind = 'gauge'
       AND r.collected_at >= u.upgraded_at - INTERVAL 7 DAY AND r.collected_at < u.upgraded_at + INTERVAL 7 DAY GROUP BY ALL)
SELECT *, CASE WHEN before_mean <> 0 THEN (after_mean - before_mean) / before_mean * 100 END AS change_pct
FROM g WHERE before_n > 0 AND after_n > 0"""
