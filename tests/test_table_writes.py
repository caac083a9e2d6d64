"""Tables written in several loads, with jobs stopped between or inside their writes."""

import datetime as dt
import os
from fleetpulse.plans import samples as sm
from fleetpulse.plans import tables as tb
from fleetpulse.session import new_work_dir
from fleetpulse.sources.schemas import COUNTER_SAMPLES
from fleetpulse.streaming import jobs

from tests.test_streaming import T0, _counters, _land, _rows, _sample


def _load(spark, rows, work):
    sm.ingest_load(spark, spark.createDataFrame(rows, COUNTER_SAMPLES), _counters(spark), f"{work}/clean", f"{work}/bad")


def _ids(spark, path):
    return sorted(r.sample_id for r in spark.read.parquet(path).collect())


def test_second_load_after_one_without_invalid_rows(spark):
    work = new_work_dir(spark, "two-loads")
    _load(spark, [_sample(1, 5, 10.0)], work)
    moved = _sample(1, 60 * 30, 10.0)  # the same reading again, dated on another day
    for _ in range(2):
        _load(spark, [moved, _sample(2, 10, 20.0), _sample(3, 15, float("nan"))], work)
    assert _ids(spark, f"{work}/clean") == [1, 2] and _ids(spark, f"{work}/bad") == [3]


def test_load_after_a_stop_in_the_first_write(spark):
    work = new_work_dir(spark, "stopped-load")
    os.makedirs(f"{work}/clean/_temporary/0")
    _load(spark, [_sample(1, 5, 10.0)], work)
    assert _ids(spark, f"{work}/clean") == [1]


def test_replaced_table_ignores_a_version_left_unfinished(spark):
    path = new_work_dir(spark, "versions")
    one = tb.replace_table(spark, spark.range(3), path)
    os.makedirs(f"{path}/version=2/_temporary")
    assert tb.current(spark, path).count() == 3
    tb.replace_table(spark, tb.current(spark, path).union(spark.range(3, 5)), path)
    assert tb.current(spark, path).count() == 5 and one.count() == 3
    tb.replace_table(spark, tb.current(spark, path).limit(1), path)
    assert tb.current(spark, path).count() == 1


def test_rollup_of_a_first_load_without_valid_rows(spark):
    work = new_work_dir(spark, "empty-first")
    for i, rows in enumerate(([_sample(1, 5, float("nan"))], [_sample(2, 5, 4.0)])):
        load = spark.createDataFrame(rows, COUNTER_SAMPLES)
        assert sm.apply_rollup_load(spark, load, i, _counters(spark), f"{work}/readings", f"{work}/rollup") == i
        assert sm.rollup_rows(spark, f"{work}/rollup").count() == i


def test_heartbeat_batch_stopped_between_its_two_writes(spark):
    work = new_work_dir(spark, "stopped-heartbeat")
    rows = [_sample(1, 0, 1.0), _sample(2, 60 * 14, 1.0)]
    _land(spark, f"{work}/landing", rows, COUNTER_SAMPLES)
    moments = spark.createDataFrame(rows, COUNTER_SAMPLES).select("server_id", "collected_at")
    tb.append_new(spark, moments, f"{work}/job/moments", ["server_id", "collected_at"])
    jobs.start_collector_heartbeat(spark, f"{work}/landing", f"{work}/job").query.awaitTermination()
    assert [r.silent_minutes for r in jobs.silences_table(spark, f"{work}/job").collect()] == [60 * 14]


def test_late_reading_of_a_purged_day_leaves_its_rollup_whole(spark):
    work = new_work_dir(spark, "purge")
    paths = f"{work}/clean", f"{work}/rollup", f"{work}/purges"
    _load(spark, [_sample(i, i, 1.0) for i in range(3)] + [_sample(9, 60 * 24 * 20, 1.0)], work)
    assert [r.rows_removed for r in sm.purge_old_days(spark, *paths).collect()] == [3]
    before = _rows(sm.rollup_rows(spark, paths[1]))
    _load(spark, [_sample(5, 5, 1.0, late_minutes=60 * 24 * 25)], work)
    assert sm.purge_old_days(spark, *paths).collect() == []
    assert _rows(sm.rollup_rows(spark, paths[1])) == before and sorted(r[4] for r in before) == [1, 3]
    assert [r.sample_id for r in sm.kept_samples(spark, paths[0], paths[2]).collect()] == [9]


def test_load_writes_only_the_hours_it_touches(spark):
    work = new_work_dir(spark, "touched-hours")
    loads = [_sample(i, 60 * i, 1.0) for i in range(20)], [_sample(30, 5, 3.0), _sample(7, 60 * 7, 1.0)]
    for i, rows in enumerate(loads):
        sm.apply_rollup_load(spark, spark.createDataFrame(rows, COUNTER_SAMPLES), i, _counters(spark), f"{work}/readings", f"{work}/rollup")
    assert [(r.hour_start, r.n) for r in spark.read.parquet(f"{work}/rollup").where("load = 1").collect()] == [(T0, 2)]
    rollup = sm.rollup_rows(spark, f"{work}/rollup").collect()
    assert len(rollup) == 20 and {r.mean_value for r in rollup if r.hour_start == T0} == {2.0}


def test_a_load_is_read_once_whatever_rows_it_holds(spark):
    work = new_work_dir(spark, "read-once")
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    loads = ([_sample(1, 0, 1.0), _sample(2, 1, None), _sample(3, 2, 3.0), _sample(3, 2, 3.0)],
             [_sample(3, 2, 3.0), _sample(4, 3, 5.0), _sample(5, 4, float("nan"))], [])
    for i, (rows, added) in enumerate(zip(loads, (2, 1, 0))):
        load = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), COUNTER_SAMPLES)
        assert sm.apply_rollup_load(spark, load, i, _counters(spark), f"{work}/readings", f"{work}/rollup") == added
    assert read.value == 7
    assert [tuple(r)[4:] for r in sm.rollup_rows(spark, f"{work}/rollup").collect()] == [(3, 1.0, 5.0, 3.0)]


def test_few_stored_keys_are_compared_with_a_load(spark):
    stored = spark.range(100_000).withColumnRenamed("id", "sample_id")
    left = [r.sample_id for r in tb.perhaps_among(stored, stored.where("sample_id % 10000 = 63"), ["sample_id"]).collect()]
    assert set(range(63, 100_000, 10_000)) <= set(left) and len(left) < 20


def test_hours_continue_from_their_last_rows_without_stored_readings(spark):
    path = f"{new_work_dir(spark, 'continued-hours')}/rollup"
    columns = "server_id long, counter_id int, instance string, collected_at timestamp, value double, day date"
    for load in (0, 1, 1, 0):  # loads that run again change nothing
        new = [(1, 1, "", T0, v, T0.date()) for v in ([1.0, 2.0], [6.0])[load]]
        sm.refresh_rollup_hours(spark, spark.createDataFrame(new, columns), load, path)
    assert [tuple(r)[4:] for r in sm.rollup_rows(spark, path).collect()] == [(3, 1.0, 6.0, 3.0)]
