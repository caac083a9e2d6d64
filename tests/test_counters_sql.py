"""Counter reports against their DuckDB reference queries, on a scale-0.01 store and on the odd store
(nulls, repeated rows and repeated keys)."""

import pytest

from fleetpulse.plans import counters as c
from tests.conftest import assert_matches_sql

SERIES = ["server_id", "counter_id", "instance"]

CASES = [
    ("rollup", c.counter_rollup_hourly, c.HOURLY_ROLLUP_SQL, SERIES + ["hour_start"]),
    ("sliding", c.counter_sliding_rollup, c.SLIDING_ROLLUP_SQL, SERIES + ["window_start"]),
    ("percentiles", c.counter_percentiles, c.PERCENTILES_SQL, SERIES + ["day"]),
    ("rates", c.counter_rates, c.RATES_SQL, ["sample_id"]),
    ("ratio", c.ratio_counter_values, c.RATIO_SQL, ["sample_id"]),
    ("latest", c.latest_values, c.LATEST_SQL, SERIES),
    ("rolling", c.rolling_mean, c.ROLLING_MEAN_SQL, ["sample_id"]),
    ("top_k", c.top_k_samples, c.TOP_K_SQL, ["server_id", "rank"]),
    ("histogram", c.value_histogram, c.HISTOGRAM_SQL, ["server_id", "bin"]),
    ("hour_of_week", c.hour_of_week_profile, c.HOUR_OF_WEEK_SQL, ["server_id", "weekday", "hour"]),
    ("week_over_week", c.week_over_week, c.WEEK_OVER_WEEK_SQL, SERIES + ["day"]),
    ("downsample", c.downsample_for_charts, c.DOWNSAMPLE_SQL, SERIES + ["bucket_start"]),
    ("pivot", c.counter_pivot_wide, c.PIVOT_SQL, ["server_id", "collected_at"]),
    ("thresholds", c.suggested_thresholds, c.THRESHOLDS_SQL, SERIES),
    ("top_servers", c.fleet_top_servers, c.TOP_SERVERS_SQL, ["day", "rank"]),
    ("baseline", c.baseline_deviations, c.BASELINE_SQL, SERIES + ["hour_start"]),
    ("correlation", c.counter_correlation, c.CORRELATION_SQL, ["server_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("store", ["sf01", "odd"])
def test_counter_report_matches_sql(spark, request, store, name, query, sql, key):
    folder = request.getfixturevalue(store)
    rows = assert_matches_sql(query(spark, folder), folder, sql, key)
    if store == "sf01" and name not in ("baseline",):
        assert rows, "expected a non-empty report"
