"""The nightly load: whatever the grouping of days, stops and repeats, the store ends up the same."""

import datetime as dt

import pytest

from fleetpulse.plans import blocking, errors, files, jobs, nightly, querystats, samples, waits
from fleetpulse.session import new_work_dir
from fleetpulse.sources.tables import Store
from tests.conftest import assert_matches_sql

INGESTS = {"counter_samples": samples.ingest_counter_samples, "wait_snapshots": waits.ingest_wait_snapshots,
           "query_stats": querystats.ingest_query_stats, "session_snapshots": blocking.ingest_session_snapshots,
           "job_runs": jobs.ingest_job_history, "error_log": errors.ingest_error_log, "file_stats": files.ingest_file_stats}


def _rows(df):
    return sorted(map(str, df.collect()))


def test_report_matches_sql(spark, sf001):
    assert assert_matches_sql(nightly.nightly_store_load(spark, sf001), sf001, nightly.LOAD_REPORT_SQL, ["source", "day"])


def test_days_in_several_loads_with_a_stop_and_a_repeat(spark, sf001):
    store, target = Store(spark, sf001), new_work_dir(spark, "nightly-test")
    all_ = nightly.sources(store.perf_counters)
    nightly.load_new_days(spark, store, target, before=dt.date(2026, 3, 10))
    for name in ("wait_snapshots", "query_stats", "error_log"):  # stored, but stopped before the day was logged
        source, table = all_[name], getattr(store, name)
        source.load(spark, table.filter(f"{source.delivered_at} >= '2026-03-10' and {source.delivered_at} < '2026-03-13'"), f"{target}/{name}")
    nightly.load_new_days(spark, store, target, before=dt.date(2026, 3, 19))
    for _ in range(2):
        nightly.load_new_days(spark, store, target)
    for name, source in all_.items():
        assert _rows(source.target(spark, f"{target}/{name}")) == _rows(INGESTS[name](spark, sf001)), name
    log = nightly.load_log(spark, target)
    assert log.count() == log.select("source", "day").distinct().count() == nightly.load_report(spark, target).count()


@pytest.mark.parametrize("name", ["session_snapshots", "job_runs", "error_log"])
def test_rows_that_belong_together_in_different_loads(spark, sf001, name):
    """Every other row comes in a first load, the rest in a second."""
    store, path = Store(spark, sf001), new_work_dir(spark, "split-load")
    source, table = nightly.sources(store.perf_counters)[name], getattr(store, name)
    half = "xxhash64(*) % 2 = 0"
    for part in (half, f"not ({half})", half):
        source.load(spark, table.filter(part), path)
    assert _rows(source.target(spark, path)) == _rows(INGESTS[name](spark, sf001))


def test_running_job_finishes_in_a_later_load(spark):
    path, at = new_work_dir(spark, "running-job"), dt.datetime(2026, 3, 2, 23, 50)
    row = lambda run, step, minutes, seconds, outcome: (run, 1, "backup", step, "s", at + dt.timedelta(minutes=minutes), seconds, outcome, None)
    schema = nightly.SCHEMAS["job_runs"]
    jobs.merge_job_load(spark, spark.createDataFrame([row(1, 0, 0, 60, None), row(2, 1, 0, 60, "Succeeded")], schema), path)
    assert [(r.outcome, r.steps) for r in jobs.stored_runs(spark, path).collect()] == [("running", 1)]
    later = [row(1, 0, 0, 3600, "Failed "), row(3, 2, 30, 60, "Failed")]
    for _ in range(2):
        jobs.merge_job_load(spark, spark.createDataFrame(later, schema), path)
        assert [(r.outcome, r.steps, r.failed_step) for r in jobs.stored_runs(spark, path).collect()] == [("failed", 2, 2)]
