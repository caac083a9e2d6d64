"""Costs of statements and databases, table use, quiet slots, log patterns and replayed thresholds."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from fleetpulse.plans import errors, querystats, workload
from fleetpulse.plans.blocking import blocking_impact_daily
from fleetpulse.sources.schemas import SCHEMAS
from tests.conftest import assert_matches_sql, duck_for

T0 = dt.datetime(2026, 3, 2)  # a Monday


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_reports_match_sql(spark, request, store):
    folder = request.getfixturevalue(store)
    assert assert_matches_sql(errors.new_log_patterns(spark, folder), folder, errors.PATTERNS_SQL, ["error_number", "pattern"])
    assert assert_matches_sql(workload.database_chargeback(spark, folder), folder, workload.CHARGEBACK_SQL, workload.TENANT)


def test_log_pattern(spark):
    # invented messages
    texts = ["Disk D: 90% full  on\tnode7\nstack 0x1", "User 'o''neil [x' left [a 'b]", "open 'quote  AND [bracket", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(errors.pattern(df.text)).collect()] == [
        "disk d: ? full on ?", "user ?? left ?", "open 'quote and [bracket", "", None]


def test_interval_is_split_between_months(spark):
    rows = [(1, "d", dt.datetime(2026, 1, 31, 12), dt.datetime(2026, 3, 1, 12), 2900), (1, "d", _at(0), _at(0), 7)]
    df = spark.createDataFrame(rows, "server_id long, database_name string, interval_start timestamp, interval_end timestamp, n long")
    got = {r.month.month: r.n for r in workload.per_month(df, df.n, "n").collect()}
    assert got == {1: pytest.approx(50), 2: pytest.approx(2800), 3: pytest.approx(57)}


def test_tables_named_by_a_query(spark):
    # invented statements
    cases = {
        "SELECT a FROM [Sales].[dbo].[Orders] o JOIN dbo.\"Lines\" l ON 1=1": {("orders", False), ("lines", False)},
        "insert INTO t1(a, b) select x from (select * from s..t2) q": {("t1", True), ("t2", False)},
        "DELETE  from log; update Stock set n = 0": {("log", True), ("stock", True)},
        "exec refresh_from table1": set(), "select 'from x' , datefrom y": set(), "delete from a.b.[]": set()}
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    for text, found in df.select("text", workload.tables_named(df.text)).collect():
        assert {tuple(x) for x in found} == cases[text], text


def test_table_usage_adds_up(spark, sf01):
    """Against a plain count over the store's rows, with texts read by another expression."""
    con, uses, work, known = duck_for(sf01), defaultdict(set), defaultdict(lambda: [0, 0]), set()
    for s, d, q, n, w in con.execute(f"SELECT server_id, database_name, query_hash, executions, worker_us FROM ({querystats.QUERY_DELTAS_SQL})").fetchall():
        work[s, d, q][0] += n
        work[s, d, q][1] += w
    for s, d, q, text in con.execute("SELECT DISTINCT server_id, database_name, query_hash, query_text FROM query_stats WHERE query_text IS NOT NULL").fetchall():
        words = re.sub(r"([,;()])", r" \1 ", re.sub(r"'(?:[^']|'')*'", "?", text)).lower().split()
        for before, word, after in zip(["", *words], words, words[1:]):
            name = re.sub(r'[\[\]"]', "", after.rpartition(".")[2])
            if word in ("from", "join", "update", "into") and name and name not in ",;()":
                uses[s, d, name].add((q, word in ("update", "into") or before == "delete"))
    for s, d, name in con.execute("SELECT DISTINCT server_id, database_name, lower(table_name) FROM index_usage").fetchall():
        known.add((s, d, name))
    want = {(*k, sum(not w for _, w in uses[k]), sum(w for _, w in uses[k]), *[sum(work[k[0], k[1], q][i] for q in {q for q, _ in uses[k]}) for i in (0, 1)])
            for k in known | set(uses)}
    assert {tuple(r)[:-1] for r in workload.table_usage_map(spark, sf01).collect()} == want


def test_statement_costs_lose_nothing(spark, sf01):
    rows = workload.statement_tuning_worklist(spark, sf01).collect()
    total = duck_for(sf01).execute(f"SELECT sum(executions), sum(worker_us), sum(logical_reads) FROM ({querystats.QUERY_DELTAS_SQL})").fetchone()
    assert tuple(sum(r[c] for r in rows) for c in ("executions", "worker_us", "logical_reads")) == total
    assert sum(r.blocked_s for r in rows) == pytest.approx(sum(r.blocked_s for r in blocking_impact_daily(spark, sf01).collect()))
    assert sum(r.cpu_share for r in rows) == pytest.approx(1) == sum(r.blocked_share for r in rows)
    assert len({r.fingerprint for r in rows}) == len(rows)


def test_quiet_slot(spark):
    version = (1, _at(0), "h", None, "prod", "1", None, 4, 1, "UTC", None, True, False)
    feed = spark.createDataFrame([version, (2, *version[1:])], SCHEMAS["server_inventory"])
    rates = spark.createDataFrame([(1, _at(h), r) for h, r in ((2, 5.0), (166, 1.0), (168 + 3.5, 3.0), (50, 2.0), (60, None))],
                                  "server_id long, collected_at timestamp, rate double")
    runs = spark.createDataFrame([(1, "a", _at(49), 3600 * 2), (1, "b", _at(163), 3600), (1, "a", _at(168 + 7), 60)],
                                 "server_id long, job_name string, started_at timestamp, duration_s int")
    got = {r.server_id: tuple(r)[1:] for r in workload.quiet_slots(feed, rates, runs).collect()}
    # the slot from Sunday 21:00 has no job and the lowest load; one hour earlier a job still ends at 20:00
    assert got == {1: (7, 21, 0, 1.0), 2: (None, None, None, None)}
