"""Incidents, upgrades, indexes, backups, schedules, wait baselines and blocking impact against DuckDB reference queries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators.sequence import with_next_match
from fleetpulse.plans import blocking, files, incidents, indexes, inventory, jobs, waits
from fleetpulse.session import new_work_dir
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.streaming import jobs as streams

T0 = dt.datetime(2026, 3, 10)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture(scope="session")
def sf1():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_first_event_at_or_after_each_row(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), _at(rng.randrange(200))) for i in range(150)]
    events = [(rng.randrange(2), _at(rng.randrange(0, 190, 7)), i) for i in range(40)]
    got = with_next_match(spark.createDataFrame(rows, "id int, k int, ts timestamp"), spark.createDataFrame(events, "k int, at timestamp, e int"),
                          ["k"], "ts", "at", ["e"]).collect()
    assert {tuple(r) for r in got} == {(i, k, ts, *min([(a, e) for q, a, e in events if q == k and a >= ts], default=(None, None))) for i, k, ts in rows}


def test_reading_between_two_upgrades_counts_for_both(spark):
    version = lambda hours, v: (1, _at(hours), "h", None, "prod", v, None, 4, 1, "UTC", None, True, False)
    feed = spark.createDataFrame([version(-900, "1"), version(0, "2"), version(24, "1"), version(48, "1")], SCHEMAS["server_inventory"])
    readings = spark.createDataFrame([(1, 5, "", _at(h), v) for h, v in ((-168, 1.0), (-169, 9.0), (0, 3.0), (24, 5.0), (191.99, 7.0), (192, 9.0))],
                                     "server_id long, counter_id int, instance string, collected_at timestamp, value double")
    got = {r.upgraded_at: (r.old_version, r.new_version, r.before_n, r.after_n, r.before_mean, r.after_mean, r.change_pct)
           for r in inventory.version_impact(readings, feed).collect()}
    assert got == {_at(0): ("1", "2", 1, 2, 1.0, 4.0, 300.0), _at(24): ("2", "1", 1, 2, 3.0, 6.0, 100.0)}


def test_index_use_survives_restarts_and_drops(spark):
    def row(hours, start, index, kind, seeks, scans, size=2.0, unique=False):
        return (1, _at(hours), _at(start), "d", "t", index, None, kind, unique, size, seeks, scans, 0, 1)
    usage = spark.createDataFrame([
        row(1, 0, 1, "base", 0, 5), row(2, 0, 1, "base", 1, 9), row(3, 3, 1, "base", 0, 4, 3.0),  # 13 scans, restarted between
        row(1, 0, 2, "secondary", 3, 0), row(2, 0, 2, "secondary", 7, 0),  # dropped since, its 7 seeks count
        row(1, 0, 3, "secondary", 1, 0), row(3, 3, 3, "secondary", 0, 0),  # read before the restart
        row(1, 0, 4, "secondary", 0, 0), row(3, 3, 4, "secondary", 0, 0, None), row(3, 3, 5, "secondary", 0, 0, 1.0, True)], SCHEMAS["index_usage"])
    assert [(r.index_id, r.size_mb, r.updates, r.first_seen_at) for r in indexes.never_read(usage).collect()] == [(4, None, 2, _at(1))]
    assert [tuple(r)[3:] for r in indexes.scanned_tables(usage).collect()] == [(13, 9, 3.0, 39.0)]


def test_drift_from_an_hourly_schedule(spark):
    starts = [0, 60, 121, 180, 240, 390, 479.5]  # minutes; one run is missed, and one comes halfway between two expected starts
    runs = spark.createDataFrame([(i, 1, "j", _at(m / 60)) for i, m in enumerate(starts)], "run_id long, server_id long, job_name string, started_at timestamp")
    (r,) = jobs.schedule_drift(runs).collect()
    assert (r.period_s, r.runs, r.max_drift_s) == (3600, 7, 60.0) and r.mean_drift_s == pytest.approx((60 - 1800 - 30) / 7)


def test_backup_gap_open_at_report_time(spark):
    line = lambda i, hours, text: (i, 1, _at(hours), "backup", text)
    done = files.BACKUP_PREFIX
    log = spark.createDataFrame([line(1, 0, done + "Sales;ok"), line(2, 5, done + "Sales; ok"), line(3, 470, done + "sales;"), line(4, 6, done + "Sales")], SCHEMAS["error_log"])
    stats = spark.createDataFrame([(1, "Other"), (1, "Sales")], "server_id long, database_name string")
    got = {r.database_name: (r.backups, r.last_backup_at, r.longest_gap_h) for r in files.backup_gaps(log, stats).collect()}
    assert got == {"Other": (0, None, None), "Sales": (2, _at(5), 475.0), "sales": (1, _at(470), 10.0)}


def test_interval_counts_by_its_share_in_the_window(spark):
    windows = spark.createDataFrame([(1, _at(1), _at(0), _at(4))], "server_id long, incident_start timestamp, window_start timestamp, incident_end timestamp")
    rows = [("A", -6, 2, 80), ("B", 1, 2, 15), ("B", 4, 5, 99), ("C", 3, 30, 100), ("D", 2, 2, 500), ("E", -50, 50, 500)]
    deltas = spark.createDataFrame([(1, w, _at(a), _at(b), n) for w, a, b, n in rows],
                                   "server_id long, wait_type string, interval_start timestamp, interval_end timestamp, wait_ms long")
    top = lambda df: [tuple(r)[2] for r in incidents.largest_share(df, windows, "wait_type", "wait_ms", "top").collect()]
    assert top(deltas) == ["A"] and top(deltas.filter("wait_type > 'A' and wait_type < 'E'")) == ["B"]  # A and E tie at 20
    assert top(deltas.filter("wait_type = 'D'")) == []


def test_wait_stream_stopped_after_each_write(spark, sf001):
    """Snapshots land in three parts; a stop leaves the second part's intervals stored, once without and once with its new state."""
    snapshots = spark.read.parquet(f"{sf001}/wait_snapshots.parquet")
    want = sorted(map(str, waits.wait_deltas(snapshots).collect()))
    for state_written in (False, True):
        work = new_work_dir(spark, "wait-stream")
        for k, (low, high) in enumerate((("2026-01-01", "2026-03-09"), ("2026-03-09", "2026-03-20"), ("2026-03-20", "2027-01-01"))):
            part = snapshots.filter((F.col("captured_at") >= low) & (F.col("captured_at") < high))
            if k == 1:
                last = waits.continued(spark, part.drop("snapshot_id", "max_wait_time_ms").select(
                    "server_id", "wait_type", "captured_at", "server_started_at", *[c for c, _ in waits.TOTALS]), f"{work}/job/last", ["server_id", "wait_type"], "captured_at")
                if state_written:
                    waits.append_wait_deltas(spark, part, f"{work}/job")
                else:
                    deltas = waits.wait_deltas(last).withColumn("day", t.utc_date("interval_end"))
                    waits.append_new(spark, deltas, f"{work}/job/deltas", ["server_id", "wait_type", "interval_end"], ["day"])
            part.coalesce(1).write.mode("append").parquet(f"{work}/landing")
            streams.start_wait_deltas(spark, f"{work}/landing", f"{work}/job").query.awaitTermination()
        assert sorted(map(str, streams.wait_deltas_table(spark, f"{work}/job").collect())) == want
