"""What statements and databases cost, which tables they use, and when a server is least busy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.plans.blocking import CAPTURE, added_waits, chains, clean_sessions
from fleetpulse.plans.counters import BATCH_REQUESTS, rates, store_readings
from fleetpulse.plans.files import FILE_DELTAS_SQL, file_deltas
from fleetpulse.plans.inventory import MERGE_INVENTORY_SQL, current_servers
from fleetpulse.plans.jobs import runs
from fleetpulse.plans.querystats import QUERY_DELTAS_SQL, fingerprint, query_deltas
from fleetpulse.plans.tables import overwrite_partitions
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

QUERY = ["server_id", "database_name", "query_hash"]


# ---------------------------------------------------------------- statements by cost

def statement_costs(stats: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fleet-wide cost of each statement (by fingerprint): its own work, and time others were blocked behind it.

    Work and blocking without a known text fall under fingerprint null.
    """
    one = ["server_id", "query_hash"]
    texts = stats.filter("query_text IS NOT NULL").select(*one, "query_text").distinct().groupBy(*one).agg(
        F.min(fingerprint(F.col("query_text"))).alias("fingerprint"))
    work = query_deltas(stats).groupBy(*one).agg(*[F.sum(c).alias(c) for c in ("executions", "worker_us", "logical_reads")])
    heads = sessions.select(*CAPTURE, F.col("session_id").alias("head"), fingerprint(F.col("sql_text")).alias("fingerprint"))
    blocked = added_waits(sessions, chains(sessions)).groupBy(*CAPTURE, "head").agg(F.sum("added_s").alias("blocked_s"))
    both = work.join(texts, one, "left").drop("query_hash").unionByName(
        blocked.join(heads, [*CAPTURE, "head"], "left").select("fingerprint", "server_id", "blocked_s"), allowMissingColumns=True)
    amounts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("executions", "worker_us", "logical_reads", "blocked_s")]
    per = both.groupBy("fingerprint").agg(F.count_distinct("server_id").alias("servers"), *amounts)
    share = lambda c: F.try_divide(F.col(c), both.select(F.sum(c)).scalar())
    return per.select("*", share("worker_us").alias("cpu_share"), share("blocked_s").alias("blocked_share"))


def statement_tuning_worklist(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return statement_costs(s.query_stats, clean_sessions(s.session_snapshots))


# ---------------------------------------------------------------- tables by use

# The word after one of these names a table; after the first three it is written.
TABLE_WORD = r"(?<![^ ,;()])(update|into|delete from|from|join)(?= ([^ ,;()]*))"


def tables_named(text: Column) -> Column:
    """Tables that a query text names, as an array of ``table_name`` and ``written``."""
    s = fingerprint(text)
    words, names = F.regexp_extract_all(s, F.lit(TABLE_WORD), F.lit(1)), F.regexp_extract_all(s, F.lit(TABLE_WORD), F.lit(2))
    bare = lambda name: F.regexp_replace(F.substring_index(name, ".", -1), r'[\[\]"]', "")
    found = F.zip_with(words, names, lambda w, n: F.struct(
        bare(n).alias("table_name"), w.isin("update", "into", "delete from").alias("written")))
    return F.filter(found, lambda x: x["table_name"] != "")


def table_usage(stats: DataFrame, usage: DataFrame) -> DataFrame:
    """Per table, the queries that read and write it and their work; tables without queries included."""
    texts = stats.filter("query_text IS NOT NULL").select(*QUERY, "query_text").distinct()
    uses = texts.select(*QUERY, F.inline(tables_named(F.col("query_text")))).groupBy(*QUERY, "table_name").agg(
        F.max("written").alias("_writes"), F.max(~F.col("written")).alias("_reads"))
    work = query_deltas(stats).groupBy(*QUERY).agg(F.sum("executions").alias("executions"), F.sum("worker_us").alias("worker_us"))
    seen = stats.groupBy(*QUERY).agg(F.max("last_execution_at").alias("last_used_at"))
    table = ["server_id", "database_name", "table_name"]
    per = uses.join(work, QUERY).join(seen, QUERY).groupBy(*table).agg(
        F.count_distinct(F.when(F.col("_reads"), F.col("query_hash"))).alias("readers"),
        F.count_distinct(F.when(F.col("_writes"), F.col("query_hash"))).alias("writers"), F.sum("executions").alias("executions"),
        F.sum("worker_us").alias("worker_us"), F.max("last_used_at").alias("last_used_at"))
    known = usage.select("server_id", "database_name", F.lower("table_name").alias("table_name")).distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("readers", "writers", "executions", "worker_us")]
    return per.join(known, table, "full").select(*table, *counts, "last_used_at")


def table_usage_map(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return table_usage(s.query_stats, s.index_usage)


# ---------------------------------------------------------------- databases by month

TENANT = ["server_id", "database_name", "month"]


def per_month(deltas: DataFrame, amount: Column, out: str) -> DataFrame:
    """Sum an amount per database and month; an interval counts by the share of its length inside the month."""
    length = t.seconds_between("interval_end", "interval_start")
    first, last = (F.trunc(t.utc_date(c), "month") for c in ("interval_start", "interval_end"))
    months = F.when(length > 0, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array(last))
    d = deltas.select("server_id", "database_name", "interval_start", "interval_end", amount.alias("_n"),
                      length.alias("_length"), F.explode(months).alias("month"))
    start = lambda day: F.unix_date(day).cast("long") * t.MICROS_PER_DAY
    inside = (F.least(t.micros("interval_end"), start(F.add_months("month", 1)))
              - F.greatest(t.micros("interval_start"), start(F.col("month")))) / F.lit(1e6)
    part = F.when(F.col("_length") > 0, F.col("_n") * inside / F.col("_length")).otherwise(F.col("_n"))
    return d.groupBy(*TENANT).agg(F.sum(part).alias(out))


def chargeback(stats: DataFrame, file_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Monthly CPU, I/O and storage of every database, and its share of the server's."""
    month = F.trunc(t.utc_date("captured_at"), "month").alias("month")
    captured = stats.select("server_id", "database_name", month).union(file_rows.select("server_id", "database_name", month)).distinct()
    cpu = per_month(query_deltas(stats), F.col("worker_us") / F.lit(1e6), "cpu_s")
    io = per_month(file_deltas(file_rows), (F.col("bytes_read") + F.col("bytes_written")) / F.lit(1048576.0), "io_mb")
    storage = file_rows.groupBy("server_id", "database_name", "file_id", month).agg(F.avg("size_mb").alias("_mb")).groupBy(*TENANT).agg(
        F.sum("_mb").alias("storage_mb"))
    amounts = ["cpu_s", "io_mb", "storage_mb"]
    rows = captured.join(cpu, TENANT, "left").join(io, TENANT, "left").join(storage, TENANT, "left").select(
        *TENANT, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in amounts])
    totals = rows.groupBy("server_id", "month").agg(*[F.sum(c).alias("_" + c) for c in amounts])
    owners = current_servers(feed).select("server_id", "owner_email")
    shares = [F.try_divide(c, "_" + c).alias(c.rpartition("_")[0] + "_share") for c in amounts]
    return rows.join(totals, ["server_id", "month"]).join(owners, "server_id", "left").select(*TENANT, "owner_email", *amounts, *shares)


def database_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a store's monthly statement into a fresh table, partitioned by month, and returns it."""
    s, path = Store(spark, folder), new_work_dir(spark, "chargeback")
    statement = chargeback(s.query_stats, s.file_stats, s.server_inventory)
    overwrite_partitions(statement, path, ["month"])  # months worked out again are replaced
    return spark.read.schema(statement.schema).parquet(path).select(*statement.columns)


_MONTH = "date_trunc('month', captured_at AT TIME ZONE 'UTC')::TIMESTAMP AS month"


def _month_sql(deltas: str, amount: str, out: str) -> str:
    return f"""SELECT server_id, database_name, month, sum(CASE WHEN interval_end > interval_start THEN {amount} *
               (epoch_us(least(interval_end, month + INTERVAL 1 MONTH)) - epoch_us(greatest(interval_start, month))) /
               (epoch_us(interval_end) - epoch_us(interval_start)) ELSE {amount} END) AS {out}
        FROM (SELECT d.*, unnest(generate_series(date_trunc('month', least(interval_start, interval_end))::TIMESTAMP,
                                                 date_trunc('month', interval_end)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM ({deltas}) d)
        GROUP BY ALL"""


CHARGEBACK_SQL = f"""WITH c AS ({_month_sql(QUERY_DELTAS_SQL, "worker_us / 1e6", "cpu_s")}),
i AS ({_month_sql(FILE_DELTAS_SQL, "((bytes_read + bytes_written) / 1048576.0::DOUBLE)", "io_mb")}),
k AS (SELECT server_id, database_name, {_MONTH} FROM query_stats UNION SELECT server_id, database_name, {_MONTH} FROM file_stats),
s AS (SELECT server_id, database_name, month, sum(mb) AS storage_mb FROM (
        SELECT server_id, database_name, file_id, {_MONTH}, avg(size_mb) AS mb FROM file_stats GROUP BY ALL) GROUP BY ALL),
r AS (SELECT k.*, coalesce(cpu_s, 0) AS cpu_s, coalesce(io_mb, 0) AS io_mb, coalesce(storage_mb, 0) AS storage_mb
      FROM k LEFT JOIN c USING (server_id, database_name, month) LEFT JOIN i USING (server_id, database_name, month)
      LEFT JOIN s USING (server_id, database_name, month)),
o AS ({MERGE_INVENTORY_SQL})
SELECT r.server_id, r.database_name, CAST(r.month AS DATE) AS month, o.owner_email, cpu_s, io_mb, storage_mb,
       cpu_s / nullif(sum(cpu_s) OVER w, 0) AS cpu_share, io_mb / nullif(sum(io_mb) OVER w, 0) AS io_share,
       storage_mb / nullif(sum(storage_mb) OVER w, 0) AS storage_share
FROM r LEFT JOIN o USING (server_id) WINDOW w AS (PARTITION BY r.server_id, r.month)"""


# ---------------------------------------------------------------- maintenance slots

WEEK_HOURS = 168


def _hour_number(at: str) -> Column:
    """Whole hours since a Monday at midnight."""
    return F.floor(t.micros(at) / F.lit(t.MICROS_PER_HOUR)) + 72  # 1970-01-01 was a Thursday


def quiet_slots(feed: DataFrame, request_rates: DataFrame, run_rows: DataFrame, hours: int = 4) -> DataFrame:
    """Each current server's weekly slot of ``hours`` with the fewest jobs, then the least traffic, then the earliest.

    All weeks count together.  Rates and runs are first brought down to the 168 hours of the week.
    """
    slot_of = F.explode(F.expr(f"transform(sequence(0, {hours - 1}), k -> CAST(pmod(_h - k, {WEEK_HOURS}) AS INT))")).alias("slot")
    of_week = lambda hour: F.pmod(hour, F.lit(WEEK_HOURS)).alias("_h")
    r = request_rates.filter("rate IS NOT NULL").groupBy("server_id", of_week(_hour_number("collected_at"))).agg(
        F.sum("rate").alias("_sum"), F.count("rate").alias("_n"))
    load = r.select("server_id", slot_of, "_sum", "_n").groupBy("server_id", "slot").agg(F.round(F.sum("_sum") / F.sum("_n"), 6).alias("load"))
    spans = run_rows.withColumn("_end", t.plus_seconds("started_at", F.col("duration_s"))).select(
        "server_id", "job_name", _hour_number("started_at").alias("_a"), _hour_number("_end").alias("_b"))
    busy = spans.select("server_id", "job_name", F.explode(F.sequence("_a", F.least("_b", F.col("_a") + WEEK_HOURS - 1))).alias("_at"))
    busy = busy.select("server_id", "job_name", of_week(F.col("_at"))).distinct()
    jobs = busy.select("server_id", "job_name", slot_of).groupBy("server_id", "slot").agg(F.count_distinct("job_name").alias("jobs"))
    best = load.join(jobs, ["server_id", "slot"], "left").groupBy("server_id").agg(
        F.min(F.struct(F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"), "load", "slot")).alias("_s"))
    slot = F.col("_s.slot")
    return current_servers(feed).select("server_id").join(best, "server_id", "left").select(
        "server_id", (F.floor(slot / 24) + 1).cast("int").alias("weekday"), F.pmod(slot, F.lit(24)).cast("int").alias("hour"),
        F.col("_s.jobs").alias("jobs"), F.col("_s.load").alias("load"))


def maintenance_slot_plan(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return quiet_slots(s.server_inventory, rates(store_readings(s, counter_ids=[BATCH_REQUESTS])), runs(s.job_runs))
