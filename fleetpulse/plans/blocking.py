"""Blocking captures: cleaning, chains to the head blocker, episodes, deadlock cycles, top blocking logins.

A capture is one (server, capture time); its rows form a graph with an edge from
each session to the session blocking it.  Graph walks run per capture,
JVM-side, over a map of the capture's edges: a capture holds the sessions of one
moment on one server, so it is small however large the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.sequence import gap_groups, with_neighbour
from fleetpulse.plans.tables import refresh_days, stored
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

CAPTURE = ["server_id", "captured_at"]
SESSION_COLUMNS = ["server_id", "captured_at", "session_id", "blocker", "wait_type", "wait_time_ms", "status",
                   "database_name", "login_name", "client_host", "program_name", "open_transactions", "sql_text"]
SESSION_SCHEMA = ("server_id long, captured_at timestamp, session_id int, blocker int, wait_type string, wait_time_ms long, "
                  "status string, database_name string, login_name string, client_host string, program_name string, "
                  "open_transactions int, sql_text string, day date")
_REST = ["wait_time_ms", "blocking_session_id", "wait_type", "status", "database_name", "login_name", "client_host",
         "program_name", "open_transactions", "sql_text"]


def clean_sessions(raw: DataFrame) -> DataFrame:
    """One row per (server, capture, session): repeats once, larger wait first on a conflict; blocker 0 read as
    null; status trimmed and lower-cased."""
    best = F.max(F.struct(*[F.col(c) for c in _REST])).alias("_r")
    one = raw.groupBy(*CAPTURE, "session_id").agg(best).select(*CAPTURE, "session_id",
                                                               *[F.col("_r")[c].alias(c) for c in _REST])
    return one.select(
        *CAPTURE, "session_id",
        F.when(F.col("blocking_session_id") != 0, F.col("blocking_session_id")).alias("blocker"),
        "wait_type", "wait_time_ms", F.lower(F.trim("status")).alias("status"), "database_name", "login_name",
        "client_host", "program_name", "open_transactions", "sql_text")


def ingest_sessions(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Add a load of captured rows and bring the clean table ``path/sessions``, partitioned by UTC day, up to date.

    Rows stay in ``path/rows`` as delivered, so a capture that arrives in several loads is cleaned as a whole.
    """
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    load = raw.withColumns({"content": content, "day": t.utc_date("captured_at")})
    refresh_days(spark, load, ["content"], f"{path}/rows", f"{path}/sessions",
                 lambda rows: clean_sessions(rows).withColumn("day", t.utc_date("captured_at")))


def stored_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The clean captures stored so far."""
    return stored(spark, f"{path}/sessions", SESSION_SCHEMA).select(*SESSION_COLUMNS)


def ingest_session_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "sessions")
    ingest_sessions(spark, Store(spark, folder).session_snapshots, path)
    return stored_sessions(spark, path)


_UTC = "AT TIME ZONE 'UTC'"
SESSIONS_SQL = f"""SELECT server_id, captured_at {_UTC} AS captured_at, session_id, nullif(blocking_session_id, 0) AS blocker,
       wait_type, wait_time_ms, lower(trim(status)) AS status, database_name, login_name, client_host, program_name,
       open_transactions, sql_text
FROM (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, session_id ORDER BY wait_time_ms DESC,
                                   blocking_session_id DESC NULLS LAST, wait_type DESC NULLS LAST, status DESC,
                                   database_name DESC, login_name DESC, client_host DESC, program_name DESC NULLS LAST,
                                   open_transactions DESC, sql_text DESC NULLS LAST) AS rn
      FROM session_snapshots) WHERE rn = 1"""


def _capture_maps(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*CAPTURE).agg(
        F.map_from_entries(F.collect_list(F.struct("session_id", "blocker"))).alias("_edges"),
        F.map_from_entries(F.collect_list(F.struct("session_id", "login_name"))).alias("_logins"),
    )


# Walk from a session's blocker until a session without a row or without a blocker.
# After more steps than the capture has sessions the walk must have revisited one.
_WALK = """aggregate(sequence(1, size(_edges) + 1),
    named_struct('cur', _b, 'depth', 1, 'done', false),
    (acc, i) -> IF(acc.done, acc,
        IF(try_element_at(_edges, acc.cur) IS NULL,
           named_struct('cur', acc.cur, 'depth', acc.depth, 'done', true),
           named_struct('cur', try_element_at(_edges, acc.cur), 'depth', acc.depth + 1, 'done', false))))"""


def chains(sessions: DataFrame) -> DataFrame:
    """For every blocked session, the head blocker of its chain and the depth; cycles flagged."""
    maps = _capture_maps(sessions)
    blocked = sessions.filter(F.col("blocker").isNotNull()).select(*CAPTURE, "session_id", F.col("blocker").alias("_b"))
    j = blocked.join(maps, CAPTURE)
    walked = j.withColumn("_w", F.expr(_WALK))
    done = F.col("_w.done")
    head = F.when(done, F.col("_w.cur"))
    return walked.select(
        *CAPTURE, "session_id", F.col("_b").alias("blocker"), head.alias("head"),
        F.when(done, F.col("_w.depth")).cast("int").alias("depth"), (~done).alias("in_cycle"),
        F.when(done, F.expr("try_element_at(_logins, _w.cur)")).alias("head_login"))


def blocking_chains(spark: SparkSession, folder: str) -> DataFrame:
    return chains(clean_sessions(Store(spark, folder).session_snapshots))


_CHAIN_CTES = f"""s AS ({SESSIONS_SQL}),
walk AS (
    SELECT server_id, captured_at, session_id AS start, blocker AS cur, 1 AS depth, [session_id] AS path, false AS cyc
    FROM s WHERE blocker IS NOT NULL
    UNION ALL
    SELECT w.server_id, w.captured_at, w.start, n.blocker, w.depth + 1, list_append(w.path, w.cur),
           list_contains(w.path, n.blocker) OR n.blocker = w.cur
    FROM walk w JOIN s n ON n.server_id = w.server_id AND n.captured_at = w.captured_at AND n.session_id = w.cur
    WHERE n.blocker IS NOT NULL AND NOT w.cyc
),
last AS (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, start ORDER BY depth DESC) AS rn FROM walk),
ch AS (
    SELECT l.server_id, l.captured_at, l.start AS session_id, b.blocker,
           CASE WHEN l.cyc THEN NULL ELSE l.cur END AS head,
           CAST(CASE WHEN l.cyc THEN NULL ELSE l.depth END AS INTEGER) AS depth,
           l.cyc AS in_cycle, CASE WHEN l.cyc THEN NULL ELSE h.login_name END AS head_login
    FROM last l JOIN s b ON b.server_id = l.server_id AND b.captured_at = l.captured_at AND b.session_id = l.start
    LEFT JOIN s h ON h.server_id = l.server_id AND h.captured_at = l.captured_at AND h.session_id = l.cur
    WHERE l.rn = 1
)"""

CHAINS_SQL = f"""WITH RECURSIVE {_CHAIN_CTES}
SELECT * FROM ch"""


def episodes(sessions: DataFrame, chain_rows: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Consecutive blocking captures of a server (at most ``gap_minutes`` apart) merged into episodes."""
    blocked = sessions.filter(F.col("blocker").isNotNull())
    per_capture = blocked.groupBy(*CAPTURE).agg(
        F.count(F.lit(1)).alias("_blocked"), F.max("wait_time_ms").alias("_wait"),
        F.collect_set("database_name").alias("_dbs"))
    heads = chain_rows.filter(F.col("head").isNotNull()).groupBy(*CAPTURE).agg(F.collect_set("head").alias("_heads"))
    caps = per_capture.join(heads, CAPTURE, "left")
    g = gap_groups(caps, ["server_id"], ["captured_at"], gap_minutes * t.MICROS_PER_MINUTE, "_ep")
    return g.groupBy("server_id", "_ep").agg(
        F.min("captured_at").alias("episode_start"), F.max("captured_at").alias("episode_end"),
        F.count(F.lit(1)).alias("captures"), F.max("_blocked").alias("max_blocked"), F.max("_wait").alias("max_wait_ms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("_heads", F.array().cast("array<int>"))))))
        .alias("heads"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_dbs")))).alias("databases"),
    ).select("server_id", "episode_start", "episode_end", "captures", "max_blocked", "max_wait_ms", "heads", "databases")


def blocking_episodes(spark: SparkSession, folder: str) -> DataFrame:
    s = clean_sessions(Store(spark, folder).session_snapshots)
    return episodes(s, chains(s))


# From a session, follow blocker links; it is on a cycle when the walk comes back to it.
_CYCLE = """aggregate(sequence(1, size(_edges) + 1),
    named_struct('cur', try_element_at(_edges, session_id), 'path', array(session_id), 'found', false, 'stop', false),
    (acc, i) -> IF(acc.stop, acc,
        IF(acc.cur IS NULL, named_struct('cur', acc.cur, 'path', acc.path, 'found', false, 'stop', true),
        IF(acc.cur = session_id, named_struct('cur', acc.cur, 'path', acc.path, 'found', true, 'stop', true),
        IF(array_contains(acc.path, acc.cur), named_struct('cur', acc.cur, 'path', acc.path, 'found', false, 'stop', true),
           named_struct('cur', try_element_at(_edges, acc.cur), 'path', concat(acc.path, array(acc.cur)),
                        'found', false, 'stop', false))))))"""


def cycles(sessions: DataFrame) -> DataFrame:
    """Distinct blocking cycles per capture: the sessions that block each other in a ring."""
    maps = _capture_maps(sessions)
    blocked = sessions.filter(F.col("blocker").isNotNull()).select(*CAPTURE, "session_id")
    w = blocked.join(maps, CAPTURE).withColumn("_c", F.expr(_CYCLE))
    found = w.filter(F.col("_c.found")).select(*CAPTURE, F.array_sort("_c.path").alias("members"))
    return found.distinct().select(*CAPTURE, "members", F.size("members").cast("int").alias("size"))


def deadlock_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return cycles(clean_sessions(Store(spark, folder).session_snapshots))


EPISODES_SQL = f"""WITH RECURSIVE {_CHAIN_CTES},
cap AS (SELECT server_id, captured_at, count(*) AS blocked, max(wait_time_ms) AS mx, list(database_name) AS dbs
        FROM s WHERE blocker IS NOT NULL GROUP BY ALL),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR captured_at - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END) OVER (
          PARTITION BY server_id ORDER BY captured_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
      FROM (SELECT *, lag(captured_at) OVER (PARTITION BY server_id ORDER BY captured_at) AS prev FROM cap)),
e AS (SELECT server_id, ep, min(captured_at) AS episode_start, max(captured_at) AS episode_end, count(*) AS captures,
             max(blocked) AS max_blocked, max(mx) AS max_wait_ms, list_sort(list_distinct(flatten(list(dbs)))) AS databases
      FROM g GROUP BY server_id, ep)
SELECT e.server_id, e.episode_start, e.episode_end, e.captures, e.max_blocked, e.max_wait_ms,
       coalesce((SELECT list_sort(list_distinct(list(ch.head))) FROM ch WHERE ch.server_id = e.server_id
                 AND ch.head IS NOT NULL AND ch.captured_at BETWEEN e.episode_start AND e.episode_end), []) AS heads,
       e.databases
FROM e"""


TOP_LOGINS_SQL = f"""WITH RECURSIVE {_CHAIN_CTES},
g AS (SELECT server_id, head_login, count(*) AS blocked_pairs, count(DISTINCT captured_at) AS captures,
             max(depth) AS max_depth FROM ch WHERE NOT in_cycle AND head_login IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY server_id ORDER BY blocked_pairs DESC, head_login) AS INTEGER) AS rank
FROM g"""


def top_logins(chain_rows: DataFrame) -> DataFrame:
    """Logins heading the most blocking per server (blocked sessions, captures, deepest chain, rank)."""
    c = chain_rows.filter(~F.col("in_cycle") & F.col("head_login").isNotNull())
    g = c.groupBy("server_id", "head_login").agg(
        F.count(F.lit(1)).alias("blocked_pairs"), F.count_distinct("captured_at").alias("captures"),
        F.max("depth").alias("max_depth"))
    w = Window.partitionBy("server_id").orderBy(F.col("blocked_pairs").desc(), F.col("head_login"))
    return g.withColumn("rank", F.row_number().over(w))


def top_blocking_logins(spark: SparkSession, folder: str) -> DataFrame:
    return top_logins(chains(clean_sessions(Store(spark, folder).session_snapshots)))


def added_waits(sessions: DataFrame, chain_rows: DataFrame) -> DataFrame:
    """Blocked sessions with ``added_s``, the time blocked that earlier captures have not shown yet.

    Captures repeat a long wait; each adds only what has passed since the session was last seen blocked.
    """
    at = [*CAPTURE, "session_id"]
    blocked = chain_rows.join(sessions.select(*at, "wait_time_ms"), at)
    nb = with_neighbour(blocked, ["server_id", "session_id"], ["captured_at"], [])
    since = t.seconds_between("captured_at", "prev_captured_at")
    return nb.select(*chain_rows.columns, F.least(F.col("wait_time_ms") / 1000.0, since).alias("added_s"))


def blocking_impact(sessions: DataFrame, chain_rows: DataFrame) -> DataFrame:
    """Time sessions spent blocked per server and UTC day, by the login at the head of their chains."""
    per = added_waits(sessions, chain_rows).groupBy("server_id", t.utc_date("captured_at").alias("day"), "head_login").agg(
        F.sum("added_s").alias("blocked_s"))
    total = per.groupBy("server_id", "day").agg(F.sum("blocked_s").alias("total_blocked_s"))
    return per.join(total, ["server_id", "day"]).select(
        "server_id", "day", "head_login", "blocked_s", "total_blocked_s",
        F.when(F.col("total_blocked_s") != 0, F.col("blocked_s") / F.col("total_blocked_s")).alias("share"))


def blocking_impact_daily(spark: SparkSession, folder: str) -> DataFrame:
    s = clean_sessions(Store(spark, folder).session_snapshots)
    return blocking_impact(s, chains(s))


IMPACT_SQL = f"""WITH RECURSIVE {_CHAIN_CTES},
b AS (SELECT ch.*, s.wait_time_ms / 1000 AS waited,
             (epoch_us(ch.captured_at) - epoch_us(lag(ch.captured_at) OVER (PARTITION BY ch.server_id, ch.session_id ORDER BY ch.captured_at))) / 1e6 AS since
      FROM ch JOIN s USING (server_id, captured_at, session_id)),
g AS (SELECT server_id, CAST(captured_at AS DATE) AS day, head_login, sum(least(waited, coalesce(since, waited))) AS blocked_s FROM b GROUP BY ALL)
SELECT *, sum(blocked_s) OVER (PARTITION BY server_id, day) AS total_blocked_s,
       CASE WHEN sum(blocked_s) OVER (PARTITION BY server_id, day) <> 0
            THEN blocked_s / sum(blocked_s) OVER (PARTITION BY server_id, day) END AS share
FROM g"""
