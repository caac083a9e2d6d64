"""Streaming jobs over landing folders the tests build: late rows, redeliveries, stop and restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from fleetpulse.plans import counters as c
from fleetpulse.plans import samples as sm
from fleetpulse.sources.schemas import COUNTER_SAMPLES, ERROR_LOG
from fleetpulse.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
COUNTERS = [(1, "Processor", "cpu", "gauge", "percent", "server", None),
            (6, "Statistics", "batch_requests", "cumulative", "count", "server", None)]


def _counters(spark):
    return spark.createDataFrame(COUNTERS, "counter_id int, object_name string, counter_name string, kind string, "
                                           "unit string, scope string, base_counter_id int")


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _sample(sid, minutes, value, counter=1, server=1, late_minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (sid, server, counter, None, at, value, at + dt.timedelta(minutes=late_minutes, seconds=2))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_rollup_stream_with_late_rows_redelivery_and_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-rollup-")
    landing, folder = os.path.join(work, "landing"), os.path.join(work, "job")
    first = [_sample(1, 5, 10.0), _sample(2, 65, 20.0), _sample(3, 70, float("nan"))]
    second = [_sample(1, 5, 10.0, late_minutes=30), _sample(4, 10, 30.0, late_minutes=60 * 24 * 3),
              _sample(5, 125, 40.0, counter=99)]
    third = [_sample(6, 130, 50.0), _sample(2, 65, 20.0, late_minutes=5)]
    _land(spark, landing, first, COUNTER_SAMPLES)
    _land(spark, landing, second, COUNTER_SAMPLES)
    job = jobs.start_hourly_rollup(spark, landing, _counters(spark), folder, max_files_per_trigger=1)
    job.query.awaitTermination()
    _land(spark, landing, third, COUNTER_SAMPLES)
    job = jobs.start_hourly_rollup(spark, landing, _counters(spark), folder, max_files_per_trigger=1)
    job.query.awaitTermination()
    every = spark.createDataFrame(first + second + third, COUNTER_SAMPLES)
    expected = c.hourly_rollup(c.rd.readings(every, _counters(spark)))
    assert _rows(jobs.rollup_table(spark, folder)) == _rows(expected.select(*sm.ROLLUP_COLUMNS))
    report = {r.batch_id: (r.rows, r.invalid, r.redelivered, r.counted) for r in job.table(spark, "batches").collect()}
    assert report == {0: (3, 1, 0, 2), 1: (3, 1, 1, 1), 2: (2, 0, 1, 1)}


def test_heartbeat_late_row_splits_silence(spark):
    work = tempfile.mkdtemp(prefix="stream-heartbeat-")
    landing, folder = os.path.join(work, "landing"), os.path.join(work, "job")
    _land(spark, landing, [_sample(1, 0, 1.0), _sample(2, 60 * 14, 1.0)], COUNTER_SAMPLES)
    job = jobs.start_collector_heartbeat(spark, landing, folder, max_files_per_trigger=1)
    job.query.awaitTermination()
    assert [(r.silent_minutes) for r in jobs.silences_table(spark, folder).collect()] == [60 * 14]
    _land(spark, landing, [_sample(3, 60 * 7, 1.0, late_minutes=60 * 24)], COUNTER_SAMPLES)
    job = jobs.start_collector_heartbeat(spark, landing, folder, max_files_per_trigger=1)
    job.query.awaitTermination()
    assert sorted(r.silent_minutes for r in jobs.silences_table(spark, folder).collect()) == [60 * 7, 60 * 7]


def test_login_burst_stream_alerts_once_per_burst(spark):
    work = tempfile.mkdtemp(prefix="stream-logins-")
    landing, folder = os.path.join(work, "landing"), os.path.join(work, "job")
    # made-up failed logins from one client, 20 s apart
    msg = "Logon refused for account 'svc_{}': bad password. [client 10.1.2.3]"
    rows = [(i, 1, T0 + dt.timedelta(seconds=20 * i), "Logon", msg.format(i % 2)) for i in range(14)]
    _land(spark, landing, rows[:11], ERROR_LOG)
    _land(spark, landing, rows[11:], ERROR_LOG)
    job = jobs.start_login_bursts(spark, landing, folder, max_files_per_trigger=1)
    job.query.awaitTermination()
    (b,) = jobs.bursts_table(spark, folder).collect()
    assert b.failures == 14 and b.alerted_at == T0 + dt.timedelta(seconds=180)
    assert job.table(spark, "alerts").count() == 1
