"""Wait and plan-cache reports against DuckDB reference queries, plus checks of the approximate and
text-normalising reports against exact Python computations."""

import re

import pytest

from fleetpulse.plans import querystats as q
from fleetpulse.plans import waits as w
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    ("wait_deltas", w.ingest_wait_snapshots, w.WAIT_DELTAS_SQL, ["server_id", "wait_type", "interval_end"]),
    ("restarts", w.server_restarts, w.RESTARTS_SQL, ["server_id", "started_at"]),
    ("top_waits", w.top_waits_daily, w.TOP_WAITS_SQL, ["server_id", "day", "rank"]),
    ("signal", w.signal_wait_ratio, w.SIGNAL_SQL, ["server_id", "hour_start"]),
    ("query_deltas", q.ingest_query_stats, q.QUERY_DELTAS_SQL,
     ["server_id", "query_hash", "plan_hash", "plan_created_at", "interval_end"]),
    ("top_cpu", q.top_queries_by_cpu, q.TOP_CPU_SQL, ["server_id", "day", "rank"]),
    ("regressions", q.plan_regressions, q.REGRESSIONS_SQL, ["server_id", "query_hash", "new_created_at"]),
    ("query_inventory", q.query_inventory, q.QUERY_INVENTORY_SQL, ["server_id", "query_hash"]),
    ("workload", q.database_workload_daily, q.WORKLOAD_SQL, ["server_id", "database_name", "day"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_report_matches_sql(spark, request, store, name, query, sql, key):
    folder = request.getfixturevalue(store)
    rows = assert_matches_sql(query(spark, folder), folder, sql, key)
    assert rows


def test_approx_distinct_within_error(spark, sf01):
    got = {(r.server_id, r.day): (r.distinct_queries, r.captures) for r in q.approx_distinct_queries(spark, sf01).collect()}
    con = duck_for(sf01)
    exact = con.execute("""SELECT server_id, CAST(captured_at AT TIME ZONE 'UTC' AS DATE) d, count(DISTINCT query_hash), count(*)
                           FROM query_stats GROUP BY GROUPING SETS ((server_id, d), (d))""").fetchall()
    assert len(got) == len(exact)
    for s, d, n, c in exact:
        est, cap = got[(s, d)]
        assert cap == c
        assert abs(est - n) <= max(1, 0.05 * n)


def _py_fingerprint(text):
    s = re.sub(r"(?:(?<![A-Za-z0-9_])[Nn])?'(?:[^']|'')*'", "?", text)
    s = re.sub(r"(?<![A-Za-z0-9_@])[0-9]+(?:\.[0-9]+)?", "?", s)
    s = re.sub(r"\(\s*\?(?:\s*,\s*\?)*\s*\)", "(?)", s)
    s = s.lower()
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")


def test_fingerprints_match_python(spark, sf01):
    rows = duck_for(sf01).execute(
        "SELECT query_text, query_hash, server_id FROM query_stats WHERE query_text IS NOT NULL").fetchall()
    agg = {}
    for text, h, s in rows:
        e = agg.setdefault(_py_fingerprint(text), [set(), set(), set(), 0])
        e[0].add(text), e[1].add(h), e[2].add(s)
        e[3] += 1
    got = {r.fingerprint: (r.texts, r.query_hashes, r.servers, r.captures) for r in q.query_fingerprints(spark, sf01).collect()}
    assert got == {k: (len(a), len(b), len(c), n) for k, (a, b, c, n) in agg.items()}


def test_fingerprint_law(spark):
    # made-up query texts differing only in literals, case and spacing
    texts = ["SELECT a FROM t WHERE id = 42 AND name = N'O''Brien' AND x IN (1,2,3)",
             "select a  from t where id = 7 and name = 'x' and x in (4, 5)",
             "SELECT a FROM t\nWHERE id = 3.5 AND name = n'' AND x IN ( 9 )"]
    df = spark.createDataFrame([(t,) for t in texts], "query_text string")
    fps = {r[0] for r in df.select(q.fingerprint(df.query_text)).collect()}
    assert fps == {"select a from t where id = ? and name = ? and x in (?)"}
