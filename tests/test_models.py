"""Models checked on series built by the test whose answer is known."""

import datetime as dt
import random

from fleetpulse.plans import models as m

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
READING = "sample_id long, server_id long, counter_id int, instance string, collected_at timestamp, value double, kind string"


def _hourly(spark, values, counter=1, server=1, start_id=0):
    return [(start_id + i, server, counter, "", T0 + dt.timedelta(hours=i, minutes=10), v, "gauge")
            for i, v in enumerate(values)]


def test_forecast_of_flat_series_is_flat(spark):
    df = spark.createDataFrame(_hourly(spark, [42.0] * (24 * 10)), READING)
    rows = m.hourly_forecast(df).collect()
    assert len(rows) == 24
    assert all(abs(r.forecast - 42.0) < 1e-9 and r.lower == r.upper == r.forecast for r in rows)
    assert min(r.forecast_at for r in rows) == T0 + dt.timedelta(days=10)


def test_change_point_found_at_level_shift(spark):
    rnd = random.Random(1)
    values = [10 + rnd.random() for _ in range(48)] + [30 + rnd.random() for _ in range(48)]
    df = spark.createDataFrame(_hourly(spark, values), READING)
    (cp,) = m.change_points(df).collect()
    assert cp.change_at == T0 + dt.timedelta(hours=48)
    assert 9 < cp.level_before < 12 and 29 < cp.level_after < 32


def test_every_server_gets_a_cluster(spark):
    rows = []
    for s in range(1, 7):
        level = 10.0 if s <= 3 else 80.0
        rows += _hourly(spark, [level + (i % 3) for i in range(72)], server=s, start_id=s * 10_000)
        rows += [(s * 10_000 + 5000 + i, s, 6, "", T0 + dt.timedelta(hours=i, minutes=10), float(i * 100 * s), "cumulative")
                 for i in range(72)]
    df = spark.createDataFrame(rows, READING)
    got = {r.server_id: r.cluster for r in m.workload_clusters(df, k=2).collect()}
    assert set(got) == set(range(1, 7))
    assert got[1] == got[2] == got[3] != got[4]


def test_every_series_is_forecast_for_all_hours(spark):
    silent = _hourly(spark, [5.0] * 30, server=2, start_id=1000)
    daily = [(2000 + d, 3, 1, "", T0 + dt.timedelta(days=d, hours=9), 7.0, "gauge") for d in range(20)]
    df = spark.createDataFrame(_hourly(spark, [1.0] * (24 * 20)) + silent + daily, READING)
    rows = m.hourly_forecast(df).collect()
    assert {s: sum(r.server_id == s for r in rows) for s in (1, 2, 3)} == {1: 24, 2: 24, 3: 24}
    assert all(abs(r.forecast - {1: 1.0, 2: 5.0, 3: 7.0}[r.server_id]) < 1e-9 for r in rows)


def test_clean_step_is_found_once_at_its_hour(spark):
    df = spark.createDataFrame(_hourly(spark, [10.0] * 48 + [30.0] * 48), READING)
    assert [r.change_at for r in m.change_points(df).collect()] == [T0 + dt.timedelta(hours=48)]


def test_no_readings_give_no_clusters(spark):
    assert m.workload_clusters(spark.createDataFrame([], READING)).count() == 0
