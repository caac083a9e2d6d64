"""Scheduled job history: one row per run, failure summaries and streaks, slow, stuck, missed and late runs.

The history lists, per run, an outcome row (step 0) whose start and duration are
the run's, and one row per step.  Outcomes are normalised to lower case; a run
with no outcome yet is ``running``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.intervals import points_in_intervals
from fleetpulse.operators.sequence import running_total, with_neighbour
from fleetpulse.plans.tables import append_new, overwrite_partitions, stored, values_of
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store

JOB = ["server_id", "job_name"]
RUN_COLUMNS = ["run_id", "server_id", "job_name", "started_at", "duration_s", "outcome", "steps", "failed_step"]
RUN_SCHEMA = ("run_id long, server_id long, job_name string, started_at timestamp, duration_s int, outcome string, steps int, "
              "failed_step int, day date")


def runs(history: DataFrame) -> DataFrame:
    """Fold step rows into their runs: steps of the same server and job starting within the run's span.

    Steps meet runs through hourly buckets of the run span (an equi-join), so a
    job with a long history never compares all its runs with all its steps.
    """
    outcome_rows = history.filter(F.col("step_id") == 0).select(
        "run_id", *JOB, "started_at", "duration_s",
        F.coalesce(F.lower(F.trim("outcome")), F.lit("running")).alias("outcome"),
        t.plus_seconds("started_at", F.col("duration_s")).alias("_end"))
    steps = history.filter(F.col("step_id") > 0).select(
        *JOB, F.col("started_at").alias("_step_at"), "step_id", F.lower(F.trim("outcome")).alias("_step_outcome"))
    pairs = points_in_intervals(steps, outcome_rows, JOB, "_step_at", "started_at", "_end")
    folded = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min(F.when(F.col("_step_outcome") != "succeeded", F.col("step_id"))).alias("failed_step"))
    return outcome_rows.join(folded, "run_id", "left").select(
        "run_id", *JOB, "started_at", "duration_s", "outcome",
        F.coalesce("steps", F.lit(0)).cast("int").alias("steps"), F.col("failed_step").cast("int").alias("failed_step"))


def ingest_job_history(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "job-runs")
    merge_job_load(spark, Store(spark, folder).job_runs, work)
    return stored_runs(spark, work)


def merge_job_load(spark: SparkSession, load: DataFrame, path: str) -> None:
    """Add a load of history rows to ``path/rows`` and bring the folded ``path/runs`` up to date.

    Only days are refolded that the load touches, or whose runs last into it.  Of several copies
    of a row, the one with an outcome counts, then the one with the longest duration: a run still
    running in one load is updated when it has finished in a later one.  Any grouping of loads,
    and applying a load twice, gives the same runs.
    """
    load = load.withColumns({"day": t.utc_date("started_at"), "known": F.col("outcome").isNotNull()})
    days = set(values_of(load, "day"))
    if not days:
        return
    lasting = t.plus_seconds("started_at", F.col("duration_s")) >= F.lit(min(days)).cast("timestamp")
    days |= set(values_of(stored(spark, f"{path}/runs", RUN_SCHEMA).filter(lasting), "day"))
    append_new(spark, load, f"{path}/rows", ["run_id", "duration_s", "known"], ["day"], key_decides_partition=True)
    rows = stored(spark, f"{path}/rows", load.schema).filter(F.col("day") >= F.lit(min(days)))
    rest = [c for c in load.columns if c not in ("run_id", "known", "duration_s")]
    one = rows.groupBy("run_id").agg(F.max(F.struct("known", "duration_s", *rest)).alias("_r")).select("run_id", "_r.*")
    folded = runs(one).withColumn("day", t.utc_date("started_at")).filter(F.col("day").isin(list(days)))
    overwrite_partitions(folded, f"{path}/runs", ["day"])


def stored_runs(spark: SparkSession, path: str) -> DataFrame:
    """The job runs stored so far."""
    return stored(spark, f"{path}/runs", RUN_SCHEMA).select(*RUN_COLUMNS)


_UTC = "AT TIME ZONE 'UTC'"
RUNS_SQL = f"""WITH o AS (SELECT * FROM job_runs WHERE step_id = 0), s AS (SELECT * FROM job_runs WHERE step_id > 0)
SELECT o.run_id, o.server_id, o.job_name, o.started_at {_UTC} AS started_at, o.duration_s,
       coalesce(lower(trim(o.outcome)), 'running') AS outcome, CAST(count(s.step_id) AS INTEGER) AS steps,
       CAST(min(s.step_id) FILTER (WHERE lower(trim(s.outcome)) <> 'succeeded') AS INTEGER) AS failed_step
FROM o LEFT JOIN s ON s.server_id = o.server_id AND s.job_name = o.job_name AND s.started_at >= o.started_at
                  AND s.started_at <= o.started_at + to_seconds(o.duration_s)
GROUP BY o.run_id, o.server_id, o.job_name, o.started_at, o.duration_s, o.outcome"""


def failure_summary(run_rows: DataFrame) -> DataFrame:
    o = F.col("outcome")
    g = run_rows.groupBy(*JOB, t.utc_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), *[F.count_if(o == x).alias(x) for x in
                                          ("succeeded", "failed", "retry", "canceled", "running")],
        F.sum(F.when(o != "running", F.col("duration_s"))).cast("long").alias("total_duration_s"))
    done = F.col("runs") - F.col("running")
    return g.select(*JOB, "day", "runs", "succeeded", "failed", "retry", "canceled", "running",
                    F.when(done != 0, F.col("failed") / done).alias("failure_rate"),
                    F.coalesce("total_duration_s", F.lit(0)).cast("long").alias("total_duration_s"))


def job_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return failure_summary(runs(Store(spark, folder).job_runs))


SUMMARY_SQL = f"""WITH r AS ({RUNS_SQL})
SELECT server_id, job_name, CAST(started_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE outcome = 'succeeded') AS succeeded, count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'retry') AS retry, count(*) FILTER (WHERE outcome = 'canceled') AS canceled,
       count(*) FILTER (WHERE outcome = 'running') AS running,
       CASE WHEN count(*) FILTER (WHERE outcome <> 'running') <> 0
            THEN count(*) FILTER (WHERE outcome = 'failed') / count(*) FILTER (WHERE outcome <> 'running') END AS failure_rate,
       CAST(coalesce(sum(duration_s) FILTER (WHERE outcome <> 'running'), 0) AS BIGINT) AS total_duration_s
FROM r GROUP BY ALL"""


def failure_streaks(run_rows: DataFrame, min_failures: int = 2) -> DataFrame:
    """Maximal sequences of consecutive failed runs per job (running runs left out)."""
    done = run_rows.filter(F.col("outcome") != "running")
    numbered = running_total(done, JOB, ["started_at", "run_id"], (F.col("outcome") != "failed").cast("long"), "_grp")
    f = numbered.filter(F.col("outcome") == "failed")
    g = f.groupBy(*JOB, "_grp").agg(
        F.min(F.struct("started_at", "run_id")).alias("_first"), F.max("started_at").alias("last_at"),
        F.count(F.lit(1)).alias("failures"))
    return g.filter(F.col("failures") >= min_failures).select(
        *JOB, F.col("_first.run_id").alias("first_run_id"), F.col("_first.started_at").alias("first_at"), "last_at",
        "failures")


def job_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return failure_streaks(runs(Store(spark, folder).job_runs))


STREAKS_SQL = f"""WITH r AS ({RUNS_SQL}),
n AS (SELECT *, sum(CASE WHEN outcome <> 'failed' THEN 1 ELSE 0 END) OVER (
          PARTITION BY server_id, job_name ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
      FROM r WHERE outcome <> 'running')
SELECT server_id, job_name, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS first_at,
       max(started_at) AS last_at, count(*) AS failures
FROM n WHERE outcome = 'failed' GROUP BY server_id, job_name, g HAVING count(*) >= 2"""


def duration_anomalies(run_rows: DataFrame, history_runs: int = 10, min_runs: int = 5, factor: float = 3.0,
                       min_excess_s: int = 60) -> DataFrame:
    """Finished runs taking more than ``factor`` times the median of the job's previous runs."""
    r = run_rows.filter(F.col("outcome").isin("succeeded", "failed"))
    w = Window.partitionBy(*JOB).orderBy("started_at", "run_id").rowsBetween(-history_runs, -1)
    b = r.select("*", F.percentile("duration_s", 0.5).over(w).alias("baseline_s"), F.count(F.lit(1)).over(w).alias("_n"))
    return b.filter((F.col("_n") >= min_runs) & (F.col("duration_s") > factor * F.col("baseline_s"))
                    & (F.col("duration_s") - F.col("baseline_s") >= min_excess_s)).select(
        "run_id", *JOB, "started_at", "duration_s", "baseline_s", F.try_divide("duration_s", "baseline_s").alias("ratio"))


def job_duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return duration_anomalies(runs(Store(spark, folder).job_runs))


ANOMALIES_SQL = f"""WITH r AS ({RUNS_SQL}),
b AS (SELECT *, quantile_cont(duration_s, 0.5) OVER w AS baseline_s, count(*) OVER w AS n
      FROM r WHERE outcome IN ('succeeded', 'failed')
      WINDOW w AS (PARTITION BY server_id, job_name ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT run_id, server_id, job_name, started_at, duration_s, baseline_s, duration_s / baseline_s AS ratio
FROM b WHERE n >= 5 AND duration_s > 3 * baseline_s AND duration_s - baseline_s >= 60"""


def long_running(run_rows: DataFrame, as_of: str = "2026-03-30 00:00:00", factor: float = 2.0) -> DataFrame:
    cut = t.utc_timestamp(as_of)
    med = run_rows.filter(F.col("outcome") == "succeeded").groupBy(*JOB).agg(
        F.percentile("duration_s", 0.5).alias("median_s"))
    r = run_rows.filter((F.col("outcome") == "running") & (F.col("started_at") <= cut)).join(med, JOB, "left")
    running_s = t.seconds_between(cut, "started_at")
    return r.select("run_id", *JOB, "started_at", running_s.alias("running_s"), "median_s",
                    (F.col("median_s").isNotNull() & (running_s > factor * F.col("median_s"))).alias("overdue"))


def long_running_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return long_running(runs(Store(spark, folder).job_runs))


LONG_RUNNING_SQL = f"""WITH r AS ({RUNS_SQL}),
m AS (SELECT server_id, job_name, quantile_cont(duration_s, 0.5) AS median_s FROM r WHERE outcome = 'succeeded' GROUP BY ALL)
SELECT r.run_id, r.server_id, r.job_name, r.started_at,
       (epoch_us(TIMESTAMP '2026-03-30') - epoch_us(r.started_at)) / 1e6 AS running_s, m.median_s,
       m.median_s IS NOT NULL AND (epoch_us(TIMESTAMP '2026-03-30') - epoch_us(r.started_at)) / 1e6 > 2 * m.median_s AS overdue
FROM r LEFT JOIN m USING (server_id, job_name)
WHERE r.outcome = 'running' AND r.started_at <= TIMESTAMP '2026-03-30'"""


def missed_runs(run_rows: DataFrame, factor: float = 1.5, min_runs: int = 3) -> DataFrame:
    """Gaps between a job's run starts longer than ``factor`` usual periods (median difference)."""
    nb = with_neighbour(run_rows.select(*JOB, "started_at", "run_id"), JOB, ["started_at", "run_id"], [])
    d = nb.filter(F.col("prev_started_at").isNotNull()).select(
        *JOB, F.col("prev_started_at").alias("gap_start"), F.col("started_at").alias("gap_end"),
        t.seconds_between("started_at", "prev_started_at").alias("_diff"))
    per = d.groupBy(*JOB).agg(F.percentile("_diff", 0.5).alias("period_s"), F.count(F.lit(1)).alias("_n"))
    j = d.join(per.filter(F.col("_n") >= min_runs - 1), JOB)
    return j.filter(F.col("_diff") > factor * F.col("period_s")).select(
        *JOB, "gap_start", "gap_end", "period_s",
        (F.round(F.try_divide("_diff", "period_s")) - 1).cast("long").alias("missed"))


def missed_job_runs(spark: SparkSession, folder: str) -> DataFrame:
    return missed_runs(runs(Store(spark, folder).job_runs))


MISSED_SQL = f"""WITH r AS ({RUNS_SQL}),
d AS (SELECT server_id, job_name, lag(started_at) OVER w AS gap_start, started_at AS gap_end,
             (epoch_us(started_at) - epoch_us(lag(started_at) OVER w)) / 1e6 AS diff
      FROM r WINDOW w AS (PARTITION BY server_id, job_name ORDER BY started_at, run_id)),
p AS (SELECT server_id, job_name, quantile_cont(diff, 0.5) AS period_s, count(*) AS n FROM d
      WHERE gap_start IS NOT NULL GROUP BY ALL)
SELECT d.server_id, d.job_name, d.gap_start, d.gap_end, p.period_s, CAST(round(d.diff / p.period_s) - 1 AS BIGINT) AS missed
FROM d JOIN p USING (server_id, job_name) WHERE d.gap_start IS NOT NULL AND p.n >= 2 AND d.diff > 1.5 * p.period_s"""


def schedule_drift(run_rows: DataFrame, min_runs: int = 3) -> DataFrame:
    """How far each job's runs start from its schedule, per UTC day.

    The schedule is fitted: it begins with the first run and repeats with the usual time between
    runs (lower median, in whole minutes).  A run belongs to the nearest expected start, so a
    missed run shifts nothing.
    """
    nb = with_neighbour(run_rows.select(*JOB, "started_at", "run_id"), JOB, ["started_at", "run_id"], [])
    gap = t.micros("started_at") - t.micros("prev_started_at")
    fit = nb.withColumn("_gap", gap).groupBy(*JOB).agg(
        F.min("started_at").alias("_first"), F.count("*").alias("_n"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _gap)").alias("_gap"))
    fit = fit.withColumn("_period", F.floor(F.col("_gap") / t.MICROS_PER_MINUTE + 0.5) * F.lit(t.MICROS_PER_MINUTE)).filter(
        (F.col("_n") >= min_runs) & (F.col("_period") > 0))
    since = t.micros("started_at") - t.micros("_first")
    early = F.pmod(since + F.floor(F.col("_period") / 2), F.col("_period")) - F.floor(F.col("_period") / 2)
    d = run_rows.join(fit, JOB).withColumn("_drift", early / F.lit(1e6))
    return d.groupBy(*JOB, t.utc_date("started_at").alias("day"), F.floor(F.col("_period") / 1_000_000).alias("period_s")).agg(
        F.count("*").alias("runs"), F.avg("_drift").alias("mean_drift_s"), F.max("_drift").alias("max_drift_s"))


def job_schedule_drift(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_drift(runs(Store(spark, folder).job_runs))


DRIFT_SQL = f"""WITH r AS ({RUNS_SQL}),
d AS (SELECT *, epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY server_id, job_name ORDER BY started_at, run_id))
                AS gap FROM r),
p AS (SELECT server_id, job_name, min(epoch_us(started_at)) AS t0, count(*) AS n,
             CAST(floor(quantile_disc(gap, 0.5) / 60e6 + 0.5) * 60 AS BIGINT) AS period_s FROM d GROUP BY ALL),
x AS (SELECT r.server_id, r.job_name, CAST(r.started_at AS DATE) AS day, p.period_s,
             (epoch_us(r.started_at) - p.t0) / 1e6 - floor((epoch_us(r.started_at) - p.t0) / 1e6 / p.period_s + 0.5) * p.period_s AS drift
      FROM r JOIN p USING (server_id, job_name) WHERE p.n >= 3 AND p.period_s > 0)
SELECT server_id, job_name, day, period_s, count(*) AS runs, avg(drift) AS mean_drift_s, max(drift) AS max_drift_s
FROM x GROUP BY ALL"""
