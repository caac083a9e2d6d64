"""What else happened on a server around a breach incident.

Each incident's window begins an hour before its first breach.  Everything that has a time or a
duration of its own (errors, restarts, blocking captures, job runs, wait and query intervals)
meets the windows of its server through shared days, so no server's history is compared as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.intervals import overlap_seconds, points_in_intervals, touching_intervals
from fleetpulse.plans import alerts, blocking, errors, jobs, querystats, waits
from fleetpulse.plans.counters import store_readings
from fleetpulse.plans.jobs import RUNS_SQL
from fleetpulse.sources.tables import Store

INCIDENT = ["server_id", "incident_start"]
WINDOW = ("window_start", "incident_end")


def _inside(events: DataFrame, windows: DataFrame, at: str) -> DataFrame:
    return points_in_intervals(events, windows, ["server_id"], at, *WINDOW, t.MICROS_PER_DAY).groupBy(*INCIDENT)


def largest_share(intervals: DataFrame, windows: DataFrame, name: str, amount: str, out: str) -> DataFrame:
    """Per incident, the ``name`` with the most of ``amount``, of which each interval counts by its share inside the window."""
    bounds = ("interval_start", "interval_end")
    rows = intervals.filter(F.col("interval_end") > F.col("interval_start")).select("server_id", *bounds, name, amount)
    share = overlap_seconds(WINDOW, bounds) / t.seconds_between("interval_end", "interval_start")
    per = touching_intervals(windows, rows, ["server_id"], WINDOW, bounds).groupBy(*INCIDENT, name).agg(F.sum(F.col(amount) * share).alias("_n"))
    return per.filter(F.col("_n") > 0).groupBy(*INCIDENT).agg(F.min_by(name, F.struct(-F.col("_n"), name)).alias(out))


def active_jobs(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """Names of the jobs that ran at some time in each window; a run still running has no end."""
    spans = runs.filter(F.col("outcome") != "running").select(
        "server_id", "job_name", "started_at", t.plus_seconds("started_at", F.col("duration_s")).alias("_end"))
    ended = touching_intervals(windows, spans, ["server_id"], WINDOW, ("started_at", "_end")).select(*INCIDENT, "job_name")
    open_ = runs.filter(F.col("outcome") == "running").groupBy("server_id", "job_name").agg(F.min("started_at").alias("_since"))
    lasting = windows.join(open_, "server_id").filter(F.col("_since") <= F.col("incident_end")).select(*INCIDENT, "job_name")
    return ended.union(lasting).groupBy(*INCIDENT).agg(F.array_sort(F.collect_set("job_name")).alias("jobs"))


def incident_context(incidents: DataFrame, events: DataFrame, restarts: DataFrame, chains: DataFrame, runs: DataFrame,
                     wait_deltas: DataFrame, query_deltas: DataFrame, hours_before: int = 1) -> DataFrame:
    """One row per incident with errors, restarts, most blocked sessions, active jobs, top wait and top query."""
    windows = incidents.select(*INCIDENT, "incident_end", "max_severity", F.timestamp_micros(
        t.micros("incident_start") - hours_before * t.MICROS_PER_HOUR).alias("window_start")).checkpoint()
    bare = windows.drop("max_severity")
    headers = events.filter(F.coalesce("error_number", "severity", "state").isNotNull())
    captures = chains.groupBy("server_id", "captured_at").agg(F.count("*").alias("_blocked"))
    facts = [
        _inside(headers.select("server_id", "logged_at"), bare, "logged_at").agg(F.count("*").alias("errors")),
        _inside(restarts.filter("is_restart").select("server_id", "started_at"), bare, "started_at").agg(F.count("*").alias("restarts")),
        _inside(captures, bare, "captured_at").agg(F.max("_blocked").alias("max_blocked")),
        active_jobs(runs, bare),
        largest_share(wait_deltas.filter(~waits.is_idle(F.col("wait_type"))), bare, "wait_type", "wait_ms", "top_wait"),
        largest_share(query_deltas, bare, "query_hash", "worker_us", "top_query"),
    ]
    whole = reduce(lambda one, more: one.join(more, INCIDENT, "left"), facts, windows)
    return whole.select(
        *INCIDENT, "incident_end", "max_severity", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("errors", "restarts", "max_blocked")],
        F.coalesce("jobs", F.array().cast("array<string>")).alias("jobs"), "top_wait", "top_query")


def incident_context_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    breaches = alerts.breaches(alerts.rule_applications(store_readings(s), s.alert_rules))
    return incident_context(
        alerts.incidents(breaches), errors.events(s.error_log), waits.restarts(s.wait_snapshots),
        blocking.chains(blocking.clean_sessions(s.session_snapshots)), jobs.runs(s.job_runs),
        waits.wait_deltas(s.wait_snapshots), querystats.query_deltas(s.query_stats))


def _top(table: str, name: str, amount: str, extra: str = "") -> str:
    return f"""(SELECT server_id, incident_start, arg_min({name}, (-n, {name})) AS top FROM (
        SELECT i.server_id, i.incident_start, d.{name}, sum(CAST(d.{amount} AS DOUBLE) * (epoch_us(least(i.incident_end, d.interval_end))
                   - epoch_us(greatest(i.w, d.interval_start))) / (epoch_us(d.interval_end) - epoch_us(d.interval_start))) AS n
        FROM i JOIN ({table}) d ON d.server_id = i.server_id AND d.interval_start <= i.incident_end AND d.interval_end >= i.w
         AND d.interval_end > d.interval_start {extra} GROUP BY ALL) WHERE n > 0 GROUP BY ALL)"""


CONTEXT_SQL = f"""WITH i AS (SELECT *, incident_start - INTERVAL 1 HOUR AS w FROM ({alerts.BREACH_INCIDENTS_SQL})),
e AS ({errors.EVENTS_SQL}), s AS ({waits.RESTARTS_SQL}), r AS ({RUNS_SQL}),
c AS (SELECT server_id, captured_at, count(*) AS n FROM ({blocking.CHAINS_SQL}) GROUP BY ALL),
tw AS {_top(waits.WAIT_DELTAS_SQL, "wait_type", "wait_ms", "AND NOT (d.wait_type LIKE '%!_IDLE' ESCAPE '!' OR d.wait_type LIKE 'IDLE!_%' ESCAPE '!')")},
tq AS {_top(querystats.QUERY_DELTAS_SQL, "query_hash", "worker_us")}
SELECT i.server_id, i.incident_start, i.incident_end, i.max_severity,
       (SELECT count(*) FROM e WHERE e.server_id = i.server_id AND e.severity IS NOT NULL AND e.logged_at BETWEEN i.w AND i.incident_end) AS errors,
       (SELECT count(*) FROM s WHERE s.server_id = i.server_id AND s.is_restart AND s.started_at BETWEEN i.w AND i.incident_end) AS restarts,
       coalesce((SELECT max(n) FROM c WHERE c.server_id = i.server_id AND c.captured_at BETWEEN i.w AND i.incident_end), 0) AS max_blocked,
       coalesce((SELECT list_sort(list_distinct(list(r.job_name))) FROM r WHERE r.server_id = i.server_id AND r.started_at <= i.incident_end
                 AND (r.outcome = 'running' OR r.started_at + to_seconds(r.duration_s) >= i.w)), []) AS jobs,
       tw.top AS top_wait, tq.top AS top_query
FROM i LEFT JOIN tw USING (server_id, incident_start) LEFT JOIN tq USING (server_id, incident_start)"""
