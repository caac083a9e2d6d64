"""Error log: parsing into error events, daily trends, severe-error alerts and failed-login bursts.

An error is logged as two lines sharing the time and process: a header
``Error N (severity S, state T)`` and then its text.  Login failures name the
account in quotes and the client as ``[client a.b.c.d]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.alerting import cooldown
from fleetpulse.operators.sequence import gap_groups
from fleetpulse.plans.tables import refresh_days, stored
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

# Header line of an error event.
HEADER = r"^Error ([0-9]+) \(severity ([0-9]+), state ([0-9]+)\)\z"
# Login failure line and where its account and client address are.
LOGIN_FAILURE_PREFIX = "Logon refused for account '"
CLIENT = r"\[client ([^\]]*)\]"

EVENT_COLUMNS = ["entry_id", "server_id", "logged_at", "process_info", "error_number", "severity", "state", "text"]
EVENT_SCHEMA = ("entry_id long, server_id long, logged_at timestamp, process_info string, error_number int, severity int, "
                "state int, text string, day date")


def _header_number(i: int):
    return F.regexp_extract("message", HEADER, i).try_cast("int")


def events(log: DataFrame) -> DataFrame:
    """Error headers with their text line folded in; every other line kept as a message.

    Lines of one (server, time, process) are a handful, so the window that pairs a
    header with the next line sorts tiny groups.
    """
    is_header = F.col("message").rlike(HEADER)
    w = Window.partitionBy("server_id", "logged_at", "process_info").orderBy("entry_id")
    lines = log.select("entry_id", "server_id", "logged_at", "process_info", "message", is_header.alias("_h"))
    paired = lines.select(
        "*", F.lead("message").over(w).alias("_next"), F.lead("_h").over(w).alias("_next_h"),
        F.lag("_h").over(w).alias("_prev_h"))
    consumed = ~F.col("_h") & F.coalesce(F.col("_prev_h"), F.lit(False))
    return paired.filter(~consumed).select(
        "entry_id", "server_id", "logged_at", "process_info",
        F.when(F.col("_h"), _header_number(1)).alias("error_number"), F.when(F.col("_h"), _header_number(2)).alias("severity"),
        F.when(F.col("_h"), _header_number(3)).alias("state"),
        F.when(F.col("_h"), F.when(~F.col("_next_h"), F.col("_next"))).otherwise(F.col("message")).alias("text"))


def append_events(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Add a load of log lines and bring the events ``path/events``, partitioned by UTC day, up to date.

    Lines stay in ``path/lines``, so a header finds its text even if that arrives in a later load.
    """
    refresh_days(spark, log.withColumn("day", t.utc_date("logged_at")), ["entry_id"], f"{path}/lines", f"{path}/events",
                 lambda lines: events(lines).withColumn("day", t.utc_date("logged_at")))


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    """The events stored so far."""
    return stored(spark, f"{path}/events", EVENT_SCHEMA).select(*EVENT_COLUMNS)


def ingest_error_log(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "error-events")
    append_events(spark, Store(spark, folder).error_log, path)
    return stored_events(spark, path)


_UTC = "AT TIME ZONE 'UTC'"
EVENTS_SQL = f"""WITH l AS (
    SELECT *, regexp_full_match(message, 'Error ([0-9]+) \\(severity ([0-9]+), state ([0-9]+)\\)') AS h FROM error_log
), p AS (
    SELECT *, lead(message) OVER w AS nxt, lead(h) OVER w AS nxt_h, lag(h) OVER w AS prev_h
    FROM l WINDOW w AS (PARTITION BY server_id, logged_at, process_info ORDER BY entry_id)
)
SELECT entry_id, server_id, logged_at {_UTC} AS logged_at, process_info,
       CASE WHEN h THEN TRY_CAST(regexp_extract(message, '^Error ([0-9]+)', 1) AS INTEGER) END AS error_number,
       CASE WHEN h THEN TRY_CAST(regexp_extract(message, 'severity ([0-9]+)', 1) AS INTEGER) END AS severity,
       CASE WHEN h THEN TRY_CAST(regexp_extract(message, 'state ([0-9]+)', 1) AS INTEGER) END AS state,
       CASE WHEN h THEN (CASE WHEN NOT nxt_h THEN nxt END) ELSE message END AS text
FROM p WHERE h OR NOT coalesce(prev_h, false)"""


def trends(event_rows: DataFrame) -> DataFrame:
    e = event_rows.filter(F.col("error_number").isNotNull())
    return e.groupBy("server_id", "error_number", t.utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("errors"), F.max("severity").alias("max_severity"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))


def error_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends(events(Store(spark, folder).error_log))


TRENDS_SQL = f"""WITH e AS ({EVENTS_SQL})
SELECT server_id, error_number, CAST(logged_at AS DATE) AS day, count(*) AS errors, max(severity) AS max_severity,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM e WHERE error_number IS NOT NULL GROUP BY ALL"""


def severe_alerts(event_rows: DataFrame, min_severity: int = 17, wait_minutes: int = 60) -> DataFrame:
    """Errors of at least ``min_severity``, at most one per server and error number per ``wait_minutes``."""
    c = event_rows.filter(F.col("severity") >= min_severity).select(
        "entry_id", "server_id", "error_number", "severity", "logged_at")
    kept = cooldown(c, ["server_id", "error_number"], "logged_at", "entry_id", wait_minutes * t.MICROS_PER_MINUTE,
                    "repeats")
    return kept.select("entry_id", "server_id", "error_number", "severity", "logged_at", "repeats")


def severe_error_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return severe_alerts(events(Store(spark, folder).error_log))


def login_failures(log: DataFrame) -> DataFrame:
    """Failed-login lines with the account and the client address (lines without a client skipped)."""
    m = F.col("message")
    f = log.filter(m.startswith(LOGIN_FAILURE_PREFIX))
    rest = F.substring(m, len(LOGIN_FAILURE_PREFIX) + 1, 1 << 30)
    login = F.substring_index(rest, "'", 1)
    client = F.regexp_extract(m, CLIENT, 1)
    return f.filter(m.rlike(CLIENT)).select(
        "entry_id", "server_id", "logged_at", login.alias("login"), client.alias("client"))


def bursts(failures: DataFrame, gap_seconds: int = 60, min_failures: int = 10) -> DataFrame:
    """Runs of failures from one client against one server at most ``gap_seconds`` apart, of ``min_failures`` or more."""
    keys = ["server_id", "client"]
    g = gap_groups(failures, keys, ["logged_at", "entry_id"], gap_seconds * t.MICROS_PER_SECOND, "_burst")
    b = g.groupBy(*keys, "_burst").agg(
        F.min("logged_at").alias("burst_start"), F.max("logged_at").alias("burst_end"),
        F.count(F.lit(1)).alias("failures"), F.array_sort(F.collect_set("login")).alias("logins"))
    return b.filter(F.col("failures") >= min_failures).select(*keys, "burst_start", "burst_end", "failures", "logins")


def failed_login_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return bursts(login_failures(Store(spark, folder).error_log))


BURSTS_SQL = f"""WITH f AS (
    SELECT entry_id, server_id, logged_at {_UTC} AS logged_at,
           split_part(substr(message, {len(LOGIN_FAILURE_PREFIX) + 1}), '''', 1) AS login,
           regexp_extract(message, '\\[client ([^\\]]*)\\]', 1) AS client
    FROM error_log WHERE starts_with(message, '{LOGIN_FAILURE_PREFIX.replace("'", "''")}')
      AND regexp_matches(message, '\\[client [^\\]]*\\]')
), g AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(logged_at) - epoch_us(prev) > 60e6 THEN 1 ELSE 0 END) OVER (
        PARTITION BY server_id, client ORDER BY logged_at, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
    FROM (SELECT *, lag(logged_at) OVER (PARTITION BY server_id, client ORDER BY logged_at, entry_id) AS prev FROM f)
)
SELECT server_id, client, min(logged_at) AS burst_start, max(logged_at) AS burst_end, count(*) AS failures,
       list_sort(list_distinct(list(login))) AS logins
FROM g GROUP BY server_id, client, b HAVING count(*) >= 10"""


def pattern(text: Column) -> Column:
    """The first line of a message with quoted and bracketed parts and words with digits replaced by ``?``."""
    s = F.regexp_replace(F.substring_index(text, "\n", 1), r"'[^']*'", "?")
    s = F.regexp_replace(s, r"\[[^\]]*\]", "?")
    s = F.regexp_replace(s, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "?")
    return F.trim(F.regexp_replace(F.lower(s), r"\s+", " "))


def message_patterns(event_rows: DataFrame, new_since: str = "2026-03-23 00:00:00") -> DataFrame:
    """Kinds of message in the fleet's logs, with where and when they were seen; ``is_new`` if not before ``new_since``."""
    p = event_rows.withColumn("pattern", pattern(F.col("text")))
    return p.groupBy("error_number", "pattern").agg(
        F.count("*").alias("lines"), F.count_distinct("server_id").alias("servers"), F.max("severity").alias("max_severity"),
        F.min("logged_at").alias("first_seen_at"), F.max("logged_at").alias("last_seen_at")).withColumn(
        "is_new", F.col("first_seen_at") >= t.utc_timestamp(new_since))


def new_log_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return message_patterns(events(Store(spark, folder).error_log))


PATTERNS_SQL = f"""WITH e AS ({EVENTS_SQL}),
a AS (SELECT *, regexp_replace(split_part(text, chr(10), 1), '''[^'']*''', '?', 'g') AS a FROM e),
b AS (SELECT *, regexp_replace(regexp_replace(a, '\\[[^\\]]*\\]', '?', 'g'), '\\S*[0-9]\\S*', '?', 'g') AS b FROM a),
p AS (SELECT *, trim(regexp_replace(lower(b), '\\s+', ' ', 'g')) AS pattern FROM b)
SELECT error_number, pattern, count(*) AS lines, count(DISTINCT server_id) AS servers, max(severity) AS max_severity,
       min(logged_at) AS first_seen_at, max(logged_at) AS last_seen_at, min(logged_at) >= TIMESTAMP '2026-03-23' AS is_new
FROM p GROUP BY error_number, pattern"""
