"""Interval joins that stay equi-joins: rows meet intervals through shared time buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros


def points_in_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str, start: str, end: str,
                        bucket_micros: int = MICROS_PER_HOUR, how: str = "inner") -> DataFrame:
    """Pair each point with every interval of the same ``keys`` where ``start <= ts <= end``.

    Each interval is listed under every time bucket it overlaps and each point
    under its own bucket; the join is then an equi-join on (keys, bucket) with the
    exact bounds as its condition, so a key with a long history only compares
    points and intervals of the same hour instead of all pairs.  ``end`` must not
    be null.  Columns of ``intervals`` keep their names; key columns come from
    ``points``.
    """
    keys = list(keys)
    b = F.lit(bucket_micros)
    iv = intervals.withColumn("_ib", F.explode(F.sequence(F.floor(micros(start) / b), F.floor(micros(end) / b))))
    for k in keys:
        iv = iv.withColumnRenamed(k, "_iv_" + k)
    pt = points.withColumn("_pb", F.floor(micros(ts) / b))
    cond = [pt[k] == iv["_iv_" + k] for k in keys] + [pt["_pb"] == iv["_ib"], iv[start] <= pt[ts], pt[ts] <= iv[end]]
    return pt.join(iv, cond, how).drop("_pb", "_ib", *["_iv_" + k for k in keys])


def touching_intervals(left: DataFrame, right: DataFrame, keys: Sequence[str], left_bounds: tuple[str, str],
                       right_bounds: tuple[str, str], bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Pair each interval of ``left`` with every interval of ``right`` of the same ``keys`` that touches it (ends included).

    Both are listed under every time bucket they overlap, and a pair is kept in the first bucket
    that both lie in, so it comes once.  Bounds must not be null.  Apart from the keys, the two
    sides have no column name in common.
    """
    keys, b = list(keys), F.lit(bucket_micros)
    bucket = lambda c: F.floor(micros(c) / b)
    one = left.withColumns({"_lf": bucket(left_bounds[0]), "_b": F.explode(F.sequence(bucket(left_bounds[0]), bucket(left_bounds[1])))})
    two = right.withColumns({"_rf": bucket(right_bounds[0]), "_b": F.explode(F.sequence(bucket(right_bounds[0]), bucket(right_bounds[1])))})
    both = one.join(two, [*keys, "_b"]).filter(
        (F.col("_b") == F.greatest("_lf", "_rf")) & (F.col(left_bounds[0]) <= F.col(right_bounds[1]))
        & (F.col(right_bounds[0]) <= F.col(left_bounds[1])))
    return both.drop("_b", "_lf", "_rf")


def overlap_seconds(left_bounds: tuple[str, str], right_bounds: tuple[str, str]) -> Column:
    """Seconds that two touching intervals have in common."""
    return (F.least(micros(left_bounds[1]), micros(right_bounds[1]))
            - F.greatest(micros(left_bounds[0]), micros(right_bounds[0]))) / F.lit(1e6)
