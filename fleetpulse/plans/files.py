"""Database files: cumulative I/O to interval deltas, daily latency, current space and growth forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.sequence import with_neighbour
from fleetpulse.operators.stats import linear_fit
from fleetpulse.plans.tables import append_new, continued, remember_last, stored
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

FILE = ["server_id", "database_name", "file_id"]
CUMULATIVE = [("num_reads", "reads"), ("num_writes", "writes"), ("bytes_read", "bytes_read"),
              ("bytes_written", "bytes_written"), ("io_stall_read_ms", "stall_read_ms"),
              ("io_stall_write_ms", "stall_write_ms")]
DELTA_COLUMNS = [*FILE, "interval_start", "interval_end", *[n for _, n in CUMULATIVE], "size_mb", "used_mb"]
DELTA_SCHEMA = ("server_id long, database_name string, file_id int, interval_start timestamp, interval_end timestamp, "
                + "".join(f"{n} long, " for _, n in CUMULATIVE) + "size_mb double, used_mb double, day date")


def file_deltas(stats: DataFrame) -> DataFrame:
    """Per file, the I/O between consecutive captures; a fall of any counter (restart) takes current values."""
    cols = [c for c, _ in CUMULATIVE]
    nb = with_neighbour(stats.select(*FILE, "captured_at", *cols, "size_mb", "used_mb"), FILE, ["captured_at"], cols)
    fell = None
    for c in cols:
        f = F.col(c) < F.col("prev_" + c)
        fell = f if fell is None else (fell | f)
    return nb.filter(F.col("prev_captured_at").isNotNull()).select(
        *FILE, F.col("prev_captured_at").alias("interval_start"), F.col("captured_at").alias("interval_end"),
        *[F.when(fell, F.col(c)).otherwise(F.col(c) - F.col("prev_" + c)).alias(n) for c, n in CUMULATIVE],
        "size_mb", "used_mb")


def append_file_deltas(spark: SparkSession, stats: DataFrame, path: str) -> None:
    """Append the intervals that a load of captures completes to ``path/deltas``, each once.

    The last capture of every file stays in ``path/last`` for the next load.  Loads come in order of time.
    """
    load = stats.select(*FILE, "captured_at", *[c for c, _ in CUMULATIVE], "size_mb", "used_mb")
    rows = continued(spark, load, f"{path}/last", FILE, "captured_at").checkpoint()
    deltas = file_deltas(rows).withColumn("day", t.utc_date("interval_end"))
    append_new(spark, deltas, f"{path}/deltas", [*FILE, "interval_end"], ["day"], key_decides_partition=True)
    remember_last(spark, rows, f"{path}/last", FILE, "captured_at")


def stored_file_deltas(spark: SparkSession, path: str) -> DataFrame:
    """The file intervals stored so far."""
    return stored(spark, f"{path}/deltas", DELTA_SCHEMA).select(*DELTA_COLUMNS)


def ingest_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "file-deltas")
    append_file_deltas(spark, Store(spark, folder).file_stats, path)
    return stored_file_deltas(spark, path)


_UTC = "AT TIME ZONE 'UTC'"
FILE_DELTAS_SQL = f"""WITH s AS (
    SELECT *, lag(captured_at) OVER w AS p_at, lag(num_reads) OVER w AS p1, lag(num_writes) OVER w AS p2,
           lag(bytes_read) OVER w AS p3, lag(bytes_written) OVER w AS p4, lag(io_stall_read_ms) OVER w AS p5,
           lag(io_stall_write_ms) OVER w AS p6
    FROM file_stats WINDOW w AS (PARTITION BY server_id, database_name, file_id ORDER BY captured_at)
), f AS (
    SELECT *, num_reads < p1 OR num_writes < p2 OR bytes_read < p3 OR bytes_written < p4 OR io_stall_read_ms < p5
              OR io_stall_write_ms < p6 AS fell FROM s WHERE p_at IS NOT NULL
)
SELECT server_id, database_name, file_id, p_at {_UTC} AS interval_start, captured_at {_UTC} AS interval_end,
       CASE WHEN fell THEN num_reads ELSE num_reads - p1 END AS reads,
       CASE WHEN fell THEN num_writes ELSE num_writes - p2 END AS writes,
       CASE WHEN fell THEN bytes_read ELSE bytes_read - p3 END AS bytes_read,
       CASE WHEN fell THEN bytes_written ELSE bytes_written - p4 END AS bytes_written,
       CASE WHEN fell THEN io_stall_read_ms ELSE io_stall_read_ms - p5 END AS stall_read_ms,
       CASE WHEN fell THEN io_stall_write_ms ELSE io_stall_write_ms - p6 END AS stall_write_ms, size_mb, used_mb
FROM f"""


def io_latency(deltas: DataFrame) -> DataFrame:
    g = deltas.groupBy(*FILE, t.utc_date("interval_end").alias("day")).agg(
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"),
        F.sum("stall_read_ms").alias("_sr"), F.sum("stall_write_ms").alias("_sw"),
        F.sum("bytes_read").alias("_br"), F.sum("bytes_written").alias("_bw"))
    return g.select(
        *FILE, "day", "reads", "writes",
        F.when(F.col("reads") != 0, F.col("_sr") / F.col("reads")).alias("read_latency_ms"),
        F.when(F.col("writes") != 0, F.col("_sw") / F.col("writes")).alias("write_latency_ms"),
        (F.col("_br") / 1048576.0).alias("mb_read"), (F.col("_bw") / 1048576.0).alias("mb_written"))


def file_io_latency(spark: SparkSession, folder: str) -> DataFrame:
    return io_latency(file_deltas(Store(spark, folder).file_stats))


IO_LATENCY_SQL = f"""WITH d AS ({FILE_DELTAS_SQL})
SELECT server_id, database_name, file_id, CAST(interval_end AS DATE) AS day, CAST(sum(reads) AS BIGINT) AS reads,
       CAST(sum(writes) AS BIGINT) AS writes,
       CASE WHEN sum(reads) <> 0 THEN sum(stall_read_ms) / sum(reads) END AS read_latency_ms,
       CASE WHEN sum(writes) <> 0 THEN sum(stall_write_ms) / sum(writes) END AS write_latency_ms,
       sum(bytes_read) / 1048576.0 AS mb_read, sum(bytes_written) / 1048576.0 AS mb_written
FROM d GROUP BY ALL"""


def space_usage(stats: DataFrame) -> DataFrame:
    """Each file's latest capture: size, use, headroom, and growth since its earliest capture."""
    rest = ["file_type", "size_mb", "used_mb", "max_size_mb"]
    g = stats.groupBy(*FILE).agg(
        F.max(F.struct("captured_at", *rest)).alias("_l"), F.min(F.struct("captured_at", "size_mb")).alias("_f"))
    size, used, mx = F.col("_l.size_mb"), F.col("_l.used_mb"), F.col("_l.max_size_mb")
    return g.select(
        *FILE, F.col("_l.captured_at").alias("captured_at"), *[F.col("_l." + c).alias(c) for c in rest],
        F.when(used.isNotNull() & (size != 0), (size - used) / size * 100).alias("free_pct"),
        F.when(mx.isNotNull() & (mx != 0), size / mx * 100).alias("pct_of_max"),
        (size - F.col("_f.size_mb")).alias("growth_mb"))


def file_space_usage(spark: SparkSession, folder: str) -> DataFrame:
    return space_usage(Store(spark, folder).file_stats)


SPACE_SQL = f"""SELECT server_id, database_name, file_id, max(captured_at {_UTC}) AS captured_at,
       arg_max_null(file_type, captured_at) AS file_type, arg_max_null(size_mb, captured_at) AS size_mb,
       arg_max_null(used_mb, captured_at) AS used_mb, arg_max_null(max_size_mb, captured_at) AS max_size_mb,
       CASE WHEN arg_max_null(used_mb, captured_at) IS NOT NULL AND arg_max_null(size_mb, captured_at) <> 0
            THEN (arg_max_null(size_mb, captured_at) - arg_max_null(used_mb, captured_at)) / arg_max_null(size_mb, captured_at) * 100 END AS free_pct,
       CASE WHEN arg_max_null(max_size_mb, captured_at) <> 0
            THEN arg_max_null(size_mb, captured_at) / arg_max_null(max_size_mb, captured_at) * 100 END AS pct_of_max,
       arg_max_null(size_mb, captured_at) - arg_min_null(size_mb, captured_at) AS growth_mb
FROM file_stats GROUP BY ALL"""


def growth_forecast(stats: DataFrame, origin: str = "2026-03-02 00:00:00", min_rows: int = 3) -> DataFrame:
    """Straight line of each data file's used space over time and when it reaches the file's maximum size."""
    origin_us = t.utc_micros(origin)
    r = stats.filter((F.col("file_type") == "ROWS") & F.col("used_mb").isNotNull()).withColumn(
        "_t", (t.micros("captured_at") - F.lit(origin_us)) / F.lit(float(t.MICROS_PER_DAY)))
    fit = r.groupBy(*FILE).agg(*linear_fit("_t", "used_mb"), F.max(F.struct("captured_at", "max_size_mb")).alias("_l"))
    mx = F.col("_l.max_size_mb")
    full_t = (mx - F.col("intercept")) / F.col("slope")
    return fit.filter(F.col("n") >= min_rows).select(
        *FILE, "n", F.col("slope").alias("slope_mb_per_day"), F.col("intercept").alias("intercept_mb"), "r2",
        mx.alias("max_size_mb"),
        F.when((F.col("slope") > 0) & mx.isNotNull(),
               t.timestamp_or_null(full_t * t.MICROS_PER_DAY + origin_us)).alias("full_at"))


def db_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return growth_forecast(Store(spark, folder).file_stats)


GROWTH_SQL = f"""WITH r AS (SELECT *, (epoch_us(captured_at) - epoch_us(TIMESTAMP '2026-03-02')) / 86400e6 AS t
                            FROM file_stats WHERE file_type = 'ROWS' AND used_mb IS NOT NULL)
SELECT server_id, database_name, file_id, count(*) AS n, regr_slope(used_mb, t) AS slope_mb_per_day,
       regr_intercept(used_mb, t) AS intercept_mb, CASE WHEN var_pop(used_mb) > 0 THEN regr_r2(used_mb, t) END AS r2,
       arg_max_null(max_size_mb, captured_at) AS max_size_mb,
       CASE WHEN regr_slope(used_mb, t) > 0 AND arg_max_null(max_size_mb, captured_at) IS NOT NULL
            THEN make_timestamp(CAST(epoch_us(TIMESTAMP '2026-03-02') + ((arg_max_null(max_size_mb, captured_at)
                 - regr_intercept(used_mb, t)) / regr_slope(used_mb, t)) * 86400e6 AS BIGINT)) END AS full_at
FROM r GROUP BY ALL HAVING count(*) >= 3"""


# How the log reports a finished log backup; the database name stands between this and a semicolon.
BACKUP_PREFIX = "Log backup finished for database "


def backup_gaps(log: DataFrame, stats: DataFrame, as_of: str = "2026-03-30 00:00:00") -> DataFrame:
    """Per database: log backups before ``as_of``, the last one, and the longest stretch in hours without one.

    A stretch still open at ``as_of`` counts; the time before the first backup does not.
    Databases come from the file statistics and from the backups themselves.
    """
    cut, name = t.utc_timestamp(as_of), ["server_id", "database_name"]
    rest = F.substring(F.col("message"), len(BACKUP_PREFIX) + 1, 1 << 30)
    backups = log.filter(F.col("message").startswith(BACKUP_PREFIX) & rest.contains(";") & (F.col("logged_at") < cut)).select(
        "server_id", F.substring_index(rest, ";", 1).alias("database_name"), "logged_at", "entry_id")
    nb = with_neighbour(backups, name, ["logged_at", "entry_id"], [])
    per = nb.groupBy(*name).agg(F.count("*").alias("n"), F.max("logged_at").alias("last_backup_at"),
                                F.max(t.seconds_between("logged_at", "prev_logged_at")).alias("_gap"))
    known = stats.select(*name).union(backups.select(*name)).distinct()
    open_ = t.seconds_between(cut, "last_backup_at")
    return known.join(per, name, "left").select(
        *name, F.coalesce("n", F.lit(0)).cast("long").alias("backups"), "last_backup_at",
        (F.greatest("_gap", open_) / 3600).alias("longest_gap_h"))


def backup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return backup_gaps(s.error_log, s.file_stats)


BACKUP_SQL = f"""WITH b AS (
    SELECT server_id, split_part(substr(message, {len(BACKUP_PREFIX) + 1}), ';', 1) AS database_name, logged_at {_UTC} AS logged_at
    FROM error_log WHERE starts_with(message, '{BACKUP_PREFIX}') AND contains(substr(message, {len(BACKUP_PREFIX) + 1}), ';')
     AND logged_at {_UTC} < TIMESTAMP '2026-03-30'
), g AS (SELECT *, coalesce(lead(logged_at) OVER (PARTITION BY server_id, database_name ORDER BY logged_at), TIMESTAMP '2026-03-30') AS nxt FROM b),
k AS (SELECT DISTINCT server_id, database_name FROM file_stats UNION SELECT server_id, database_name FROM b)
SELECT k.server_id, k.database_name, count(g.logged_at) AS backups, max(g.logged_at) AS last_backup_at,
       max(epoch_us(g.nxt) - epoch_us(g.logged_at)) / 3600e6 AS longest_gap_h
FROM k LEFT JOIN g USING (server_id, database_name) GROUP BY ALL"""
