"""Reports checked against reference queries or exact computations in Python."""

import datetime
import math

import pytest

from fleetpulse.plans import blocking as b
from fleetpulse.plans import counters as c
from fleetpulse.plans import errors as e
from fleetpulse.plans import samples as sm
from fleetpulse.plans import waits as w
from fleetpulse.plans.sql import READINGS
from tests.conftest import assert_matches_sql, assert_rows_equal, duck_for


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_episodes_and_top_logins(spark, request, store):
    folder = request.getfixturevalue(store)
    assert assert_matches_sql(b.blocking_episodes(spark, folder), folder, b.EPISODES_SQL, ["server_id", "episode_start"])
    assert assert_matches_sql(b.top_blocking_logins(spark, folder), folder, b.TOP_LOGINS_SQL, ["server_id", "head_login"])


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_deadlock_cycles_match_graph_search(spark, request, store):
    folder = request.getfixturevalue(store)
    rows = duck_for(folder).execute(f"WITH {b._CHAIN_CTES.split(',' + chr(10) + 'walk AS', 1)[0]} SELECT server_id, captured_at, session_id, blocker FROM s").fetchall()
    graphs = {}
    for s_, t_, sid, blk in rows:
        graphs.setdefault((s_, t_), {})[sid] = blk
    expected = set()
    for cap, g in graphs.items():
        for start in g:
            path, cur = [start], g.get(start)
            while cur is not None and cur != start and cur not in path:
                path.append(cur)
                cur = g.get(cur)
            if cur == start:
                expected.add((cap[0], cap[1], tuple(sorted(path))))
    got = {(r.server_id, r.captured_at, tuple(r.members)) for r in b.deadlock_cycles(spark, folder).collect()}
    assert got == expected
    assert all(r.size == len(r.members) for r in b.deadlock_cycles(spark, folder).collect())


def test_chain_walk_cases(spark):
    # made-up capture: 2 <- 3 <- 4 chain, 5 <-> 6 cycle, 7 -> 8 where 8 has no row, 9 blocked by head 2
    t0 = datetime.datetime(2026, 3, 2, 10, 0)
    rows = [(1, t0, 2, 0, "a"), (1, t0, 3, 2, "b"), (1, t0, 4, 3, "c"), (1, t0, 5, 6, "d"), (1, t0, 6, 5, "e"),
            (1, t0, 7, 8, "f"), (1, t0, 9, 2, "g"), (1, t0, 10, 10, "h")]
    df = spark.createDataFrame(rows, "server_id long, captured_at timestamp, session_id int, blocking_session_id int, login_name string")
    for col, typ in [("wait_type", "string"), ("wait_time_ms", "long"), ("status", "string"), ("database_name", "string"),
                     ("client_host", "string"), ("program_name", "string"), ("open_transactions", "int"), ("sql_text", "string")]:
        from pyspark.sql import functions as F
        df = df.withColumn(col, F.lit(None).cast(typ))
    got = {r.session_id: (r.head, r.depth, r.in_cycle, r.head_login) for r in b.chains(b.clean_sessions(df)).collect()}
    assert got == {3: (2, 1, False, "a"), 4: (2, 2, False, "a"), 5: (None, None, True, None), 6: (None, None, True, None),
                   7: (8, 1, False, None), 9: (2, 1, False, "a"), 10: (None, None, True, None)}
    cyc = sorted(tuple(r.members) for r in b.cycles(b.clean_sessions(df)).collect())
    assert cyc == [(5, 6), (10,)]


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_severe_error_alerts_match_loop(spark, request, store):
    folder = request.getfixturevalue(store)
    ev = duck_for(folder).execute(f"SELECT entry_id, server_id, error_number, severity, logged_at FROM ({e.EVENTS_SQL}) "
                                  "WHERE severity >= 17 ORDER BY server_id, error_number, logged_at, entry_id").fetchall()
    out, last = [], {}
    for eid, s, n, sev, t in ev:
        k = (s, n)
        if k not in last or t - last[k][4] >= datetime.timedelta(minutes=60):
            last[k] = [eid, s, n, sev, t, 0]
            out.append(last[k])
        else:
            last[k][5] += 1
    df = e.severe_error_alerts(spark, folder)
    assert_rows_equal([tuple(r) for r in df.collect()], [tuple(x) for x in out], df.columns, ["entry_id"])


def test_incremental_rollup_equals_batch(spark, sf001):
    assert_matches_sql(sm.incremental_hourly_rollup(spark, sf001), sf001, c.HOURLY_ROLLUP_SQL,
                       ["server_id", "counter_id", "instance", "hour_start"])


def test_incremental_rollup_reapply_is_idempotent(spark, sf001):
    from fleetpulse.session import new_work_dir
    from fleetpulse.sources.tables import Store
    from fleetpulse.functions import time as t
    s = Store(spark, sf001)
    work = new_work_dir(spark, "reapply-test")
    days = sm.daily_loads(s.counter_samples)
    for i, d in enumerate(days[:3]):
        load = s.counter_samples.filter(t.unix_day("ingested_at") == d)
        sm.apply_rollup_load(spark, load, i, s.perf_counters, f"{work}/r", f"{work}/h")
    once = sorted(tuple(r) for r in spark.read.parquet(f"{work}/h").collect())
    load = s.counter_samples.filter(t.unix_day("ingested_at") == days[1])
    sm.apply_rollup_load(spark, load, 1, s.perf_counters, f"{work}/r", f"{work}/h")
    again = sorted(tuple(r) for r in spark.read.parquet(f"{work}/h").collect())
    assert once == again


@pytest.mark.parametrize("store", ["sf001", "odd"])
def test_resample_grid_matches_asof_sql(spark, request, store):
    folder = request.getfixturevalue(store)
    assert assert_matches_sql(sm.series_resample_grid(spark, folder), folder, sm.GRID_SQL,
                              ["server_id", "counter_id", "instance", "grid_at"])


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_approx_percentiles_within_rank_error(spark, request, store):
    folder = request.getfixturevalue(store)
    con = duck_for(folder)
    vals = {}
    for s, cid, inst, d, v in con.execute(f"WITH {READINGS} SELECT server_id, counter_id, instance, "
                                          "CAST(collected_at AS DATE), value FROM readings").fetchall():
        vals.setdefault((s, cid, inst, d), []).append(v)
    got = c.approx_counter_percentiles(spark, folder).collect()
    assert len(got) == len(vals)
    for r in got:
        xs = sorted(vals[(r.server_id, r.counter_id, r.instance, r.day)])
        n = len(xs)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = max(1, math.ceil((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert p in xs and xs[lo - 1] <= p <= xs[hi - 1]


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_availability_matches_sql(spark, request, store):
    folder = request.getfixturevalue(store)
    assert assert_matches_sql(w.server_availability(spark, folder), folder, w.AVAILABILITY_SQL, ["server_id", "day"])


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_free_space_forecast_matches_sql(spark, request, store):
    folder = request.getfixturevalue(store)
    assert assert_matches_sql(c.volume_free_space_forecast(spark, folder), folder, c.FREE_SPACE_SQL, ["server_id", "instance"])
