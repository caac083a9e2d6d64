"""Plan-cache statistics: per-interval query deltas, top queries, plan regressions, fingerprints.

Totals count from a plan's creation; a plan life is (server, query hash, plan
hash, plan creation time).  A total that falls means the plan was recompiled or
the server restarted, and the capture counts as the start of a new interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.sequence import with_neighbour
from fleetpulse.plans.tables import append_new, continued, current, remember_last, replace_table, stored
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

LIFE = ["server_id", "query_hash", "plan_hash", "plan_created_at"]
TOTALS = [("execution_count", "executions"), ("total_worker_time_us", "worker_us"),
          ("total_elapsed_time_us", "elapsed_us"), ("total_logical_reads", "logical_reads"),
          ("total_physical_reads", "physical_reads"), ("total_rows", "rows_returned")]
DELTA_COLUMNS = ["server_id", "database_name", "query_hash", "plan_hash", "plan_created_at", "interval_start",
                 "interval_end"] + [n for _, n in TOTALS]
DELTA_SCHEMA = ("server_id long, database_name string, query_hash string, plan_hash string, plan_created_at timestamp, "
                "interval_start timestamp, interval_end timestamp, " + "".join(f"{n} long, " for _, n in TOTALS) + "day date")


def query_deltas(stats: DataFrame) -> DataFrame:
    """Per plan life and capture, the work done since the previous capture (or since plan creation)."""
    cols = [c for c, _ in TOTALS]
    nb = with_neighbour(stats.select(*LIFE, "captured_at", "database_name", *cols), LIFE, ["captured_at"], cols)
    fell = None
    for c in cols:
        f = F.col(c) < F.col("prev_" + c)
        fell = f if fell is None else (fell | f)
    first = F.col("prev_captured_at").isNull() | fell
    return nb.select(
        "server_id", "database_name", "query_hash", "plan_hash", "plan_created_at",
        F.when(first, F.col("plan_created_at")).otherwise(F.col("prev_captured_at")).alias("interval_start"),
        F.col("captured_at").alias("interval_end"),
        *[F.when(first, F.col(c)).otherwise(F.col(c) - F.col("prev_" + c)).alias(n) for c, n in TOTALS])


def query_texts(stats: DataFrame) -> DataFrame:
    """One text per query hash: the non-null text of its latest capture (ties: greater stat_id)."""
    latest = F.max(F.when(F.col("query_text").isNotNull(), F.struct("captured_at", "stat_id", "query_text")))
    return stats.groupBy("query_hash").agg(latest.alias("_t")).filter(F.col("_t").isNotNull()).select(
        "query_hash", F.col("_t.query_text").alias("query_text"), F.col("_t.captured_at").alias("captured_at"))


def ingest_stats(spark: SparkSession, stats: DataFrame, path: str) -> None:
    """Append the work that a load of captures adds to ``path/deltas``, each interval once, and refresh the
    one-text-per-query table ``path/texts``.

    The last capture of every plan life stays in ``path/last`` for the next load, where it only
    serves for comparison: its own interval is stored already.  Loads come in order of time.
    """
    texts_path = f"{path}/texts"
    load = stats.select(*LIFE, "captured_at", "database_name", *[c for c, _ in TOTALS])
    rows = continued(spark, load, f"{path}/last", LIFE, "captured_at").checkpoint()
    deltas = query_deltas(rows).withColumn("day", t.utc_date("interval_end"))
    append_new(spark, deltas, f"{path}/deltas", [*LIFE, "interval_end"], ["day"], key_decides_partition=True)
    remember_last(spark, rows, f"{path}/last", LIFE, "captured_at")
    texts = query_texts(stats)
    texts = texts.unionByName(current(spark, texts_path, texts.schema)).groupBy("query_hash").agg(
        F.max(F.struct("captured_at", "query_text")).alias("_t")).select(
        "query_hash", F.col("_t.query_text").alias("query_text"), F.col("_t.captured_at").alias("captured_at"))
    replace_table(spark, texts, texts_path)


def stored_query_deltas(spark: SparkSession, path: str) -> DataFrame:
    """The query intervals stored so far."""
    return stored(spark, f"{path}/deltas", DELTA_SCHEMA).select(*DELTA_COLUMNS)


def ingest_query_stats(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "query-deltas")
    ingest_stats(spark, Store(spark, folder).query_stats, work)
    return stored_query_deltas(spark, work)


_UTC = "AT TIME ZONE 'UTC'"
QUERY_DELTAS_SQL = f"""WITH s AS (
    SELECT *, lag(captured_at) OVER w AS p_at, lag(execution_count) OVER w AS p1, lag(total_worker_time_us) OVER w AS p2,
           lag(total_elapsed_time_us) OVER w AS p3, lag(total_logical_reads) OVER w AS p4,
           lag(total_physical_reads) OVER w AS p5, lag(total_rows) OVER w AS p6
    FROM query_stats WINDOW w AS (PARTITION BY server_id, query_hash, plan_hash, plan_created_at ORDER BY captured_at)
), f AS (
    SELECT *, p_at IS NULL OR execution_count < p1 OR total_worker_time_us < p2 OR total_elapsed_time_us < p3
              OR total_logical_reads < p4 OR total_physical_reads < p5 OR total_rows < p6 AS first FROM s
)
SELECT server_id, database_name, query_hash, plan_hash, plan_created_at {_UTC} AS plan_created_at,
       (CASE WHEN first THEN plan_created_at ELSE p_at END) {_UTC} AS interval_start, captured_at {_UTC} AS interval_end,
       CASE WHEN first THEN execution_count ELSE execution_count - p1 END AS executions,
       CASE WHEN first THEN total_worker_time_us ELSE total_worker_time_us - p2 END AS worker_us,
       CASE WHEN first THEN total_elapsed_time_us ELSE total_elapsed_time_us - p3 END AS elapsed_us,
       CASE WHEN first THEN total_logical_reads ELSE total_logical_reads - p4 END AS logical_reads,
       CASE WHEN first THEN total_physical_reads ELSE total_physical_reads - p5 END AS physical_reads,
       CASE WHEN first THEN total_rows ELSE total_rows - p6 END AS rows_returned
FROM f"""


def top_cpu_queries(deltas: DataFrame, stats: DataFrame, k: int = 10) -> DataFrame:
    """Each server's ``k`` most CPU-expensive queries per UTC day with the latest text of that server's query."""
    d = deltas.withColumn("day", t.utc_date("interval_end"))
    per = d.groupBy("server_id", "day", "query_hash").agg(
        F.sum("executions").alias("executions"), F.sum("worker_us").alias("worker_us"),
        F.sum("logical_reads").alias("logical_reads"))
    w = Window.partitionBy("server_id", "day").orderBy(F.col("worker_us").desc(), F.col("query_hash"))
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    latest = F.max(F.when(F.col("query_text").isNotNull(), F.struct("captured_at", "stat_id", "query_text")))
    texts = stats.groupBy("server_id", "query_hash").agg(latest.alias("_t"))
    return top.join(texts, ["server_id", "query_hash"], "left").select(
        "server_id", "day", "rank", "query_hash", "executions", "worker_us", "logical_reads",
        F.when(F.col("executions") != 0, F.col("worker_us") / F.col("executions")).alias("avg_worker_us"),
        F.col("_t.query_text").alias("query_text"))


def top_queries_by_cpu(spark: SparkSession, folder: str) -> DataFrame:
    stats = Store(spark, folder).query_stats
    return top_cpu_queries(query_deltas(stats), stats)


TOP_CPU_SQL = f"""WITH d AS ({QUERY_DELTAS_SQL}),
p AS (SELECT server_id, CAST(interval_end AS DATE) AS day, query_hash, CAST(sum(executions) AS BIGINT) AS executions,
             CAST(sum(worker_us) AS BIGINT) AS worker_us, CAST(sum(logical_reads) AS BIGINT) AS logical_reads FROM d GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY server_id, day ORDER BY worker_us DESC, query_hash) AS INTEGER) AS rank FROM p),
txt AS (SELECT server_id, query_hash, arg_max(query_text, (captured_at, stat_id)) AS query_text
        FROM query_stats WHERE query_text IS NOT NULL GROUP BY ALL)
SELECT r.server_id, r.day, r.rank, r.query_hash, r.executions, r.worker_us, r.logical_reads,
       CASE WHEN r.executions <> 0 THEN r.worker_us / r.executions END AS avg_worker_us, txt.query_text
FROM r LEFT JOIN txt USING (server_id, query_hash) WHERE r.rank <= 10"""


def regressions(deltas: DataFrame, factor: float = 2.0) -> DataFrame:
    """Plan lives whose CPU per execution is at least ``factor`` times that of the query's previous plan life."""
    lives = deltas.groupBy(*LIFE).agg(F.sum("worker_us").alias("_w"), F.sum("executions").alias("_e")).filter(
        F.col("_e") != 0).withColumn("avg_us", F.col("_w") / F.col("_e"))
    w = Window.partitionBy("server_id", "query_hash").orderBy("plan_created_at", "plan_hash")
    prev = lives.select(
        "*", F.lag("plan_hash").over(w).alias("old_plan_hash"), F.lag("plan_created_at").over(w).alias("old_created_at"),
        F.lag("avg_us").over(w).alias("old_avg_us"))
    return prev.filter(F.col("old_avg_us").isNotNull() & (F.col("avg_us") >= factor * F.col("old_avg_us"))).select(
        "server_id", "query_hash", "old_plan_hash", F.col("plan_hash").alias("new_plan_hash"), "old_created_at",
        F.col("plan_created_at").alias("new_created_at"), "old_avg_us", F.col("avg_us").alias("new_avg_us"),
        F.try_divide("avg_us", "old_avg_us").alias("ratio"))


def plan_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return regressions(query_deltas(Store(spark, folder).query_stats))


REGRESSIONS_SQL = f"""WITH d AS ({QUERY_DELTAS_SQL}),
l AS (SELECT server_id, query_hash, plan_hash, plan_created_at, sum(worker_us) / sum(executions) AS avg_us
      FROM d GROUP BY ALL HAVING sum(executions) <> 0),
p AS (SELECT *, lag(plan_hash) OVER w AS old_plan_hash, lag(plan_created_at) OVER w AS old_created_at,
             lag(avg_us) OVER w AS old_avg_us
      FROM l WINDOW w AS (PARTITION BY server_id, query_hash ORDER BY plan_created_at, plan_hash))
SELECT server_id, query_hash, old_plan_hash, plan_hash AS new_plan_hash, old_created_at, plan_created_at AS new_created_at,
       old_avg_us, avg_us AS new_avg_us, avg_us / old_avg_us AS ratio
FROM p WHERE old_avg_us IS NOT NULL AND avg_us >= 2 * old_avg_us"""


# Normalisation patterns of query texts (Java regular expressions), applied in this order.
STRING_LITERAL = r"(?:(?<![\p{L}\p{N}_])[Nn])?'(?:[^']++|'')*+'"
NUMBER = r"(?<![\p{L}\p{N}_@])[0-9]+(?:\.[0-9]+)?"
PLACEHOLDER_LIST = r"\(\s*\?(?:\s*,\s*\?)*\s*\)"
WHITESPACE = r"\s+"


def fingerprint(text: Column) -> Column:
    """Query text with literals replaced by ``?``, lists of them folded, lower-cased and spacing collapsed."""
    s = F.regexp_replace(text, STRING_LITERAL, "?")
    s = F.regexp_replace(s, NUMBER, "?")
    s = F.regexp_replace(s, PLACEHOLDER_LIST, "(?)")
    s = F.lower(s)
    return F.trim(F.regexp_replace(s, WHITESPACE, " "))


def fingerprints(stats: DataFrame) -> DataFrame:
    """One row per fingerprint: distinct texts, query hashes and servers, and captures.

    Captures are first counted per (text, query hash, server), a partial
    aggregate that collapses the repeated captures of a query, so the regular
    expressions run once per distinct combination instead of once per capture.
    """
    per = stats.filter(F.col("query_text").isNotNull()).groupBy("query_text", "query_hash", "server_id").agg(
        F.count(F.lit(1)).alias("_n"))
    fp = per.withColumn("fingerprint", fingerprint(F.col("query_text")))
    return fp.groupBy("fingerprint").agg(
        F.count_distinct("query_text").alias("texts"), F.count_distinct("query_hash").alias("query_hashes"),
        F.count_distinct("server_id").alias("servers"), F.sum("_n").alias("captures"))


def query_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints(Store(spark, folder).query_stats)


def distinct_queries(stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct query hashes per server and day and fleet-wide per day (HyperLogLog++)."""
    d = stats.select("server_id", "query_hash", t.utc_date("captured_at").alias("day"))
    g = d.groupingSets([["server_id", "day"], ["day"]], "server_id", "day").agg(
        F.approx_count_distinct("query_hash", rsd).alias("distinct_queries"), F.count(F.lit(1)).alias("captures"))
    return g.select("server_id", "day", "distinct_queries", "captures")


def approx_distinct_queries(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_queries(Store(spark, folder).query_stats)


def inventory_of_queries(stats: DataFrame) -> DataFrame:
    return stats.groupBy("server_id", "query_hash").agg(
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"), F.count_distinct("plan_hash").alias("plans"),
        F.count_distinct("plan_hash", "plan_created_at").alias("plan_lives"),
        F.count_distinct("database_name").alias("databases"),
        F.max(F.col("query_text").isNotNull()).alias("has_text"))


def query_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_of_queries(Store(spark, folder).query_stats)


QUERY_INVENTORY_SQL = f"""SELECT server_id, query_hash, min(captured_at {_UTC}) AS first_seen, max(captured_at {_UTC}) AS last_seen,
       count(*) AS captures, count(DISTINCT plan_hash) AS plans, count(DISTINCT (plan_hash, plan_created_at)) AS plan_lives,
       count(DISTINCT database_name) AS databases, bool_or(query_text IS NOT NULL) AS has_text
FROM query_stats GROUP BY ALL"""


def database_workload(deltas: DataFrame) -> DataFrame:
    d = deltas.withColumn("day", t.utc_date("interval_end"))
    return d.groupBy("server_id", "database_name", "day").agg(
        *[F.sum(n).alias(n) for _, n in TOTALS], F.count_distinct("query_hash").alias("queries"))


def database_workload_daily(spark: SparkSession, folder: str) -> DataFrame:
    return database_workload(query_deltas(Store(spark, folder).query_stats))


WORKLOAD_SQL = f"""WITH d AS ({QUERY_DELTAS_SQL})
SELECT server_id, database_name, CAST(interval_end AS DATE) AS day, CAST(sum(executions) AS BIGINT) AS executions,
       CAST(sum(worker_us) AS BIGINT) AS worker_us, CAST(sum(elapsed_us) AS BIGINT) AS elapsed_us,
       CAST(sum(logical_reads) AS BIGINT) AS logical_reads, CAST(sum(physical_reads) AS BIGINT) AS physical_reads,
       CAST(sum(rows_returned) AS BIGINT) AS rows_returned, count(DISTINCT query_hash) AS queries
FROM d GROUP BY ALL"""


# The cooldown is walked candidate by candidate.
CPU_REGRESSIONS_SQL = f"""WITH RECURSIVE d AS ({QUERY_DELTAS_SQL}),
q AS (SELECT server_id, query_hash, interval_end AS seen_at, sum(worker_us) AS w, sum(executions) AS e FROM d GROUP BY ALL HAVING sum(executions) <> 0),
b AS (SELECT *, sum(w) OVER p / sum(e) OVER p AS baseline_us, count(*) OVER p AS n FROM q WINDOW p AS (
          PARTITION BY server_id, query_hash ORDER BY seen_at RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
c AS (SELECT server_id, query_hash, seen_at AS fired_at, w / e AS avg_us, baseline_us, w / e / baseline_us AS ratio,
             row_number() OVER (PARTITION BY server_id, query_hash ORDER BY seen_at) AS pos
      FROM b WHERE n >= 5 AND baseline_us > 0 AND w / e >= 2 * baseline_us),
walk AS (SELECT server_id, query_hash, pos, fired_at AS last_kept, true AS kept FROM c WHERE pos = 1
         UNION ALL
         SELECT c.server_id, c.query_hash, c.pos, CASE WHEN c.fired_at - k.last_kept >= INTERVAL 24 HOUR THEN c.fired_at ELSE k.last_kept END,
                c.fired_at - k.last_kept >= INTERVAL 24 HOUR
         FROM walk k JOIN c ON c.server_id = k.server_id AND c.query_hash = k.query_hash AND c.pos = k.pos + 1)
SELECT c.server_id, c.query_hash, c.fired_at, c.avg_us, c.baseline_us, c.ratio,
       (SELECT count(*) FROM walk o WHERE o.server_id = c.server_id AND o.query_hash = c.query_hash AND o.last_kept = c.fired_at AND NOT o.kept) AS suppressed
FROM c JOIN walk k ON k.server_id = c.server_id AND k.query_hash = c.query_hash AND k.pos = c.pos WHERE k.kept"""
