"""Hand-built edge cases the stored tables may not contain: ties, resets, bucket edges, exact gaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.operators import readings as rd
from fleetpulse.operators.sequence import gap_groups, running_total, with_neighbour
from fleetpulse.plans import counters as c
from fleetpulse.plans import errors as e
from fleetpulse.plans import samples as sm

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
READING = "sample_id long, server_id long, counter_id int, instance string, collected_at timestamp, value double, kind string"


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def test_floor_is_a_true_floor_before_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 30),), (dt.datetime(2026, 3, 2, 5, 0),)], "ts timestamp")
    got = [r[0] for r in df.select(t.hour_start("ts")).collect()]
    assert got == [dt.datetime(1969, 12, 31, 23, 0), dt.datetime(2026, 3, 2, 5, 0)]
    days = [r[0] for r in df.select(t.utc_date("ts")).collect()]
    assert days == [dt.date(1969, 12, 31), dt.date(2026, 3, 2)]
    assert [r[0] for r in df.select(t.iso_weekday("ts")).collect()] == [3, 1]


def test_rates_reset_and_equal_times(spark):
    rows = [(1, 1, 6, "", T0, 10.0, "cumulative"), (2, 1, 6, "", T0 + dt.timedelta(seconds=1), 15.0, "cumulative"),
            (3, 1, 6, "", T0 + dt.timedelta(seconds=2), 3.0, "cumulative"),
            (4, 1, 6, "", T0 + dt.timedelta(seconds=2), 4.0, "cumulative")]
    got = {r.sample_id: (r.delta, r.rate, r.reset) for r in c.rates(readings(spark, rows)).collect()}
    assert got == {2: (5.0, 5.0, False), 3: (3.0, 3.0, True), 4: (1.0, None, False)}


def test_rates_carry_across_days_and_gaps(spark):
    # a reading, then nothing for three days: the next reading still pairs with it
    rows = [(1, 1, 6, "", T0, 100.0, "cumulative"), (2, 1, 6, "", T0 + dt.timedelta(days=3, seconds=10), 150.0, "cumulative")]
    (r,) = c.rates(readings(spark, rows)).collect()
    assert r.sample_id == 2 and r.prev_collected_at == T0 and r.seconds == 3 * 86400 + 10


def test_neighbour_and_running_total_match_plain_windows(spark):
    import random
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 2]), T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5)), rnd.random() < 0.3)
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, flag boolean")
    got = {r.id: (r.prev_id, r.total) for r in running_total(
        with_neighbour(df, ["k"], ["ts", "id"], ["id"]), ["k"], ["ts", "id"], F.col("flag").cast("long"), "total").collect()}
    exp = {}
    for k in (1, 2):
        seq = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0]))
        run, prev = 0, None
        for r in seq:
            run += int(r[3])
            exp[r[0]] = (prev, run)
            prev = r[0]
    assert got == exp


def test_gap_groups_exact_gap_merges(spark):
    rows = [(1, T0), (2, T0 + dt.timedelta(minutes=30)), (3, T0 + dt.timedelta(minutes=60, microseconds=1))]
    df = spark.createDataFrame(rows, "id long, ts timestamp").withColumn("k", F.lit(1))
    got = {r.id: r.g for r in gap_groups(df, ["k"], ["ts", "id"], 30 * t.MICROS_PER_MINUTE, "g").collect()}
    assert got[1] == got[2] != got[3]


def test_rolling_mean_includes_reading_exactly_one_hour_back_and_crosses_midnight(spark):
    base = dt.datetime(2026, 3, 2, 23, 30)
    rows = [(1, 1, 1, "", base, 10.0, "gauge"), (2, 1, 1, "", base + dt.timedelta(hours=1), 20.0, "gauge"),
            (3, 1, 1, "", base + dt.timedelta(hours=1), 30.0, "gauge")]
    got = {r.sample_id: (r.n, r.mean_1h) for r in c.trailing_mean(readings(spark, rows)).collect()}
    assert got == {1: (1, 10.0), 2: (3, 20.0), 3: (3, 20.0)}


def test_latest_and_top_k_ties(spark):
    rows = [(5, 1, 1, "", T0, 50.0, "gauge"), (6, 1, 1, "", T0, 40.0, "gauge"), (7, 1, 1, "", T0 - dt.timedelta(hours=1), 50.0, "gauge"),
            (8, 1, 1, "", T0 - dt.timedelta(hours=2), 50.0, "gauge")]
    (lv,) = c.latest(readings(spark, rows)).collect()
    assert lv.sample_id == 6
    top = [(r.rank, r.sample_id) for r in c.top_k(readings(spark, rows)).orderBy("rank").collect()]
    assert top == [(1, 5), (2, 7), (3, 8)]


def test_one_reading_per_sample_keeps_earliest_copy(spark):
    rows = [(1, 1, 1, None, T0, 5.0, T0 + dt.timedelta(minutes=5)), (1, 1, 1, None, T0, 5.0, T0 + dt.timedelta(minutes=1)),
            (2, 1, 1, "", T0, float("nan"), T0), (3, 1, 99, "", T0, 1.0, T0), (4, 1, 1, "", T0, -1.0, T0),
            (5, 1, 1, "", T0, None, T0)]
    samples = spark.createDataFrame(rows, "sample_id long, server_id long, counter_id int, instance_name string, "
                                          "collected_at timestamp, value double, ingested_at timestamp")
    counters = spark.createDataFrame([(1, "p", "cpu", "gauge", "%", "server", None)],
                                     "counter_id int, object_name string, counter_name string, kind string, unit string, "
                                     "scope string, base_counter_id int")
    clean = sm.clean_samples(samples, counters).collect()
    assert [(r.sample_id, r.instance, r.ingested_at) for r in clean] == [(1, "", T0 + dt.timedelta(minutes=1))]
    bad = {r.sample_id: r.reason for r in sm.quarantine(samples, counters).collect()}
    assert bad == {2: "nan_value", 3: "unknown_counter", 4: "negative_gauge", 5: "null_value"}
    empty = sm.clean_samples(samples.limit(0), counters)
    assert empty.count() == 0 and empty.columns == sm.CLEAN_COLUMNS


def _rules(spark, rows):
    return spark.createDataFrame(rows, "rule_id int, counter_id int, server_id long, instance_name string, op string, "
                                       "threshold double, sustain_minutes int, cooldown_minutes int, severity string, "
                                       "notify_email string, enabled boolean")


def test_error_header_and_text_pairing(spark):
    # made-up error-log lines
    rows = [(1, 1, T0, "spid5", "Error 1205 (severity 13, state 51)"), (2, 1, T0, "spid5", "Transaction was deadlocked."),
            (3, 1, T0, "spid6", "Error 823 (severity 24, state 2)"), (4, 1, T0, "spid6", "Error 824 (severity 24, state 2)"),
            (5, 1, T0, "spid7", "Starting up database 'x'."), (6, 1, T0, "spid8", "Error 9 (severity 1, state 1) extra")]
    log = spark.createDataFrame(rows, "entry_id long, server_id long, logged_at timestamp, process_info string, message string")
    got = {r.entry_id: (r.error_number, r.severity, r.state, r.text) for r in e.events(log).collect()}
    assert got == {1: (1205, 13, 51, "Transaction was deadlocked."), 3: (823, 24, 2, None), 4: (824, 24, 2, None),
                   5: (None, None, None, "Starting up database 'x'."), 6: (None, None, None, "Error 9 (severity 1, state 1) extra")}


def test_login_bursts_exact_gap(spark):
    # made-up login failures from one client, 60 s apart, then one 61 s later
    msg = "Logon refused for account 'CORP\\u{}': bad password. [client 10.0.0.{}]"
    rows = [(i, 1, T0 + dt.timedelta(seconds=60 * i), "Logon", msg.format(i % 3, 7)) for i in range(10)]
    rows += [(10, 1, T0 + dt.timedelta(seconds=60 * 9 + 61), "Logon", msg.format(0, 7)),
             (11, 1, T0, "Logon", "Logon refused for account 'nobody': no client here")]
    log = spark.createDataFrame(rows, "entry_id long, server_id long, logged_at timestamp, process_info string, message string")
    (b,) = e.bursts(e.login_failures(log)).collect()
    assert b.client == "10.0.0.7" and b.failures == 10 and b.logins == ["CORP\\u0", "CORP\\u1", "CORP\\u2"]


@pytest.mark.parametrize("q", [0.5])
def test_percentile_of_two_values_is_their_mean(spark, q):
    rows = [(1, 1, 1, "", T0, 1.0, "gauge"), (2, 1, 1, "", T0 + dt.timedelta(minutes=1), 4.0, "gauge"),
            (3, 1, 2, "", T0, 7.0, "gauge")]
    got = {r.counter_id: (r.n, r.p50, r.stddev) for r in c.daily_percentiles(readings(spark, rows)).collect()}
    assert got == {1: (2, 2.5, pytest.approx(2.1213203435596424)), 2: (1, 7.0, None)}


@pytest.mark.parametrize("slope,full", [(1.0, True), (1e-12, False)])
def test_full_time_beyond_timestamps_is_null(spark, slope, full):
    from fleetpulse.plans.files import growth_forecast

    rows = [(1, "db", 1, "ROWS", T0 + dt.timedelta(days=k), 100.0 + slope * k, 1e6 if not full else 200.0) for k in range(4)]
    df = spark.createDataFrame(rows, "server_id long, database_name string, file_id int, file_type string, captured_at timestamp, used_mb double, max_size_mb double")
    (r,) = growth_forecast(df).collect()
    assert (r.full_at is not None) == full


def test_jobs_that_took_no_time_have_no_ratio(spark):
    from fleetpulse.plans.jobs import duration_anomalies, missed_runs

    rows = [(k, 1, "backup", T0, 0 if k < 6 else 100, "succeeded") for k in range(7)] + [(9, 1, "backup", T0 + dt.timedelta(hours=1), 0, "succeeded")]
    df = spark.createDataFrame(rows, "run_id long, server_id long, job_name string, started_at timestamp, duration_s long, outcome string")
    assert [(r.run_id, r.ratio) for r in duration_anomalies(df).collect()] == [(6, None)]
    assert [r.missed for r in missed_runs(df).collect()] == [None]


def test_digits_after_any_letter_are_part_of_a_name(spark):
    from fleetpulse.plans.querystats import fingerprint

    df = spark.createDataFrame([("SELECT é1, 12 FROM t2",)], "q string")
    assert df.select(fingerprint(df.q)).first()[0] == "select é1, ? from t2"


def test_sliding_windows_over_midnight_shuffle_readings_once(spark):
    start = dt.datetime(2026, 3, 2, 22, 50)
    times = [start + dt.timedelta(minutes=m) for m in (0, 3, 9, 31, 62, 70, 71, 95, 200, 261)]
    rows = [(1, 2, "", at, float(i * i % 7)) for i, at in enumerate(times)]
    readings = spark.createDataFrame(rows, "server_id long, counter_id int, instance string, collected_at timestamp, value double")
    out = c.sliding_rollup(readings)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    expected, quarter = [], dt.timedelta(minutes=15)
    for k in range(-8, 30):
        s = dt.datetime(2026, 3, 2, 23, 0) + k * quarter
        inside = [r[4] for r in rows if s <= r[3] < s + 4 * quarter]
        if inside:
            expected.append((1, 2, "", s, s + 4 * quarter, len(inside), sum(inside) / len(inside), max(inside)))
    assert sorted(tuple(r) for r in out.collect()) == expected
