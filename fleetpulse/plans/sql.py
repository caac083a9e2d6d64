"""Shared building blocks of the DuckDB reference queries.

The reference queries state, in plain SQL over the stored tables, what a
report returns; the tests run them in DuckDB and compare with the Spark plan.
Times are turned into naive UTC timestamps (``AT TIME ZONE 'UTC'``) so results
do not depend on the client's zone.
"""

def readings_cte(restrict: str = "") -> str:
    """``readings`` CTE: valid rows, one per sample_id (earliest copy), with the series instance.

    ``restrict`` (a condition on ``s`` = counter_samples, ``c`` = perf_counters)
    limits the rows *before* copies are removed, for reports defined on some
    counters only.
    """
    extra = f" AND ({restrict})" if restrict else ""
    return f"""readings AS (
    SELECT sample_id, server_id, counter_id, instance, collected_at, value, kind FROM (
        SELECT s.sample_id, s.server_id, s.counter_id, coalesce(s.instance_name, '') AS instance,
               s.collected_at AT TIME ZONE 'UTC' AS collected_at, s.value, c.kind,
               row_number() OVER (PARTITION BY s.sample_id ORDER BY s.ingested_at, s.server_id, s.counter_id,
                   coalesce(s.instance_name, ''), s.collected_at, s.value) AS copy_no
        FROM counter_samples s JOIN perf_counters c ON c.counter_id = s.counter_id
        WHERE s.value IS NOT NULL AND NOT isnan(s.value) AND NOT (c.kind = 'gauge' AND s.value < 0){extra}
    ) WHERE copy_no = 1
)"""


# Valid readings of all counters, one per sample_id.
READINGS = readings_cte()
GAUGE_READINGS = readings_cte("c.kind = 'gauge'")
CPU_READINGS = readings_cte("s.counter_id = 1")
FREE_SPACE_READINGS = readings_cte("s.counter_id = 16")

# Per-second rates of cumulative counters between consecutive readings of a series.
RATES = """rates AS (
    SELECT sample_id, server_id, counter_id, instance, collected_at, prev_at AS prev_collected_at,
           CASE WHEN value - prev_value < 0 THEN value ELSE value - prev_value END AS delta,
           (epoch_us(collected_at) - epoch_us(prev_at)) / 1e6 AS seconds,
           CASE WHEN epoch_us(collected_at) = epoch_us(prev_at) THEN NULL
                ELSE (CASE WHEN value - prev_value < 0 THEN value ELSE value - prev_value END)
                     / ((epoch_us(collected_at) - epoch_us(prev_at)) / 1e6) END AS rate,
           value - prev_value < 0 AS reset
    FROM (
        SELECT *, lag(value) OVER w AS prev_value, lag(collected_at) OVER w AS prev_at
        FROM readings WHERE kind = 'cumulative'
        WINDOW w AS (PARTITION BY server_id, counter_id, instance ORDER BY collected_at, sample_id)
    ) WHERE prev_at IS NOT NULL
)"""
