"""Blocking, job, error-log and file reports against DuckDB reference queries."""

import pytest

from fleetpulse.plans import blocking as b
from fleetpulse.plans import errors as e
from fleetpulse.plans import files as f
from fleetpulse.plans import jobs as j
from tests.conftest import assert_matches_sql

CASES = [
    ("sessions", b.ingest_session_snapshots, b.SESSIONS_SQL, ["server_id", "captured_at", "session_id"]),
    ("chains", b.blocking_chains, b.CHAINS_SQL, ["server_id", "captured_at", "session_id"]),
    ("runs", j.ingest_job_history, j.RUNS_SQL, ["run_id"]),
    ("job_summary", j.job_failure_summary, j.SUMMARY_SQL, ["server_id", "job_name", "day"]),
    ("streaks", j.job_failure_streaks, j.STREAKS_SQL, ["first_run_id"]),
    ("anomalies", j.job_duration_anomalies, j.ANOMALIES_SQL, ["run_id"]),
    ("long_running", j.long_running_jobs, j.LONG_RUNNING_SQL, ["run_id"]),
    ("missed", j.missed_job_runs, j.MISSED_SQL, ["server_id", "job_name", "gap_start"]),
    ("events", e.ingest_error_log, e.EVENTS_SQL, ["entry_id"]),
    ("trends", e.error_trends, e.TRENDS_SQL, ["server_id", "error_number", "day"]),
    ("bursts", e.failed_login_bursts, e.BURSTS_SQL, ["server_id", "client", "burst_start"]),
    ("file_deltas", f.ingest_file_stats, f.FILE_DELTAS_SQL, ["server_id", "database_name", "file_id", "interval_end"]),
    ("io_latency", f.file_io_latency, f.IO_LATENCY_SQL, ["server_id", "database_name", "file_id", "day"]),
    ("space", f.file_space_usage, f.SPACE_SQL, ["server_id", "database_name", "file_id"]),
    ("growth", f.db_growth_forecast, f.GROWTH_SQL, ["server_id", "database_name", "file_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_report_matches_sql(spark, request, store, name, query, sql, key):
    folder = request.getfixturevalue(store)
    rows = assert_matches_sql(query(spark, folder), folder, sql, key)
    if name not in ("long_running", "streaks", "missed", "bursts"):
        assert rows


@pytest.fixture(scope="session")
def sf1():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("name,query,sql,key", [c for c in CASES if c[0] in ("streaks", "missed", "bursts")],
                         ids=["streaks", "missed", "bursts"])
def test_sparse_reports_at_larger_scale(spark, sf1, name, query, sql, key):
    assert assert_matches_sql(query(spark, sf1), sf1, sql, key)
