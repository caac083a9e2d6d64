"""Shared fixtures: one local Spark session, the store folders, and DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["perf_counters", "alert_rules", "server_inventory", "counter_samples", "wait_snapshots", "query_stats",
          "session_snapshots", "job_runs", "error_log", "file_stats", "maintenance_windows", "index_usage", "alert_acknowledgements"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetpulse-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("fleetpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        # times computed from fitted lines may differ in the last microsecond
        return abs((a - b).total_seconds()) <= 1e-3
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, row[i] if row[i] is not None else 0) for i in idx)


def assert_rows_equal(spark_rows, duck_rows, columns, key):
    idx = [columns.index(k) for k in key]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _sort_key(r, idx))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: _sort_key(r, idx))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert _same(x, y), f"column {c}: {x!r} != {y!r}\nspark {ra}\nduck  {rb}"


def assert_matches_sql(df, folder: str, sql: str, key):
    """The Spark result equals the DuckDB reference query over the same tables (as a row multiset)."""
    columns = df.columns
    rows = [tuple(r) for r in df.collect()]
    con = duck_for(folder)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    assert dcols == columns, f"columns differ: {columns} vs {dcols}"
    assert_rows_equal(rows, drows, columns, key)
    return rows
