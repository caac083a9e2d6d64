"""Statistics the reports share: exact percentiles, medians and straight-line fits.

All of them are Spark aggregate expressions, so they run as partial aggregation
before the shuffle where the function allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_percentiles(value: str, qs: Sequence[float], names: Sequence[str]) -> list[Column]:
    """Exact percentiles with linear interpolation at position 1 + (n - 1) q (Spark ``percentile``)."""
    arr = F.percentile(F.col(value), list(qs))
    return [arr[i].alias(n) for i, n in enumerate(names)]


def exact_percentiles_compressed(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                                 names: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Exact percentiles per group for groups that may be very large.

    Values are first counted per ``(keys, value)`` (combined map-side), then the
    percentile is taken over distinct values weighted by their counts, so memory
    per group grows with its distinct values, not its rows.  ``extra``
    aggregates are computed over the weighted rows (use ``_w`` as the count).
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    arr = F.expr(f"percentile(`{value}`, array({', '.join(repr(float(q)) for q in qs)}), _w)")
    return counted.groupBy(*keys).agg(*[arr[i].alias(n) for i, n in enumerate(names)], *extra)


def median(value: str, name: str) -> Column:
    """Median (mean of the middle two for an even count)."""
    return F.percentile(F.col(value), 0.5).alias(name)


def linear_fit(x: str, y: str, prefix: str = "") -> list[Column]:
    """Ordinary least squares of ``y`` on ``x``: n, slope, intercept, r2 (r2 null when ``y`` is constant).

    Uses Spark's numerically stable moment aggregates; all are partial aggregates.
    """
    xs, ys = F.col(x), F.col(y)
    var_y = F.var_pop(ys)
    return [
        F.count(ys).alias(prefix + "n"),
        F.regr_slope(ys, xs).alias(prefix + "slope"),
        F.regr_intercept(ys, xs).alias(prefix + "intercept"),
        F.when(var_y > 0, F.regr_r2(ys, xs)).alias(prefix + "r2"),
    ]
