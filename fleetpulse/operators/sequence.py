"""Ordered operations per key that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(time)`` sorts every row of a key in one task;
if one server or series holds a large share of the data that task runs out of
memory.  The helpers here split each key's rows by a time bucket (a UTC day by
default), do the ordered work inside each (key, bucket) partition, and repair the
bucket edges from a small per-bucket summary table:

* :func:`with_neighbour` attaches the previous (or next) row's columns; the first
  row of a bucket gets the last row of the nearest earlier bucket that has rows.
* :func:`with_next_match` attaches the first row of another table at or after each row.
* :func:`running_total` computes a prefix sum per key; each bucket adds the totals
  of all earlier buckets.

The per-bucket summary has one row per key and bucket, so its own window sorts
only a few hundred rows per key per year.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import MICROS_PER_DAY, micros

BUCKET = "_bucket"


def time_bucket(ts: str, width_micros: int = MICROS_PER_DAY) -> Column:
    return F.floor(micros(ts) / F.lit(width_micros))


def _on(keys: Sequence[str], left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[k] == right[k] for k in keys]


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                   prefix: str = "prev_", direction: str = "previous", bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``order`` and ``cols``: the value on the neighbouring row within ``keys``.

    Rows are ordered by ``order`` (the first column is the time that decides the
    bucket; later ones break ties).  ``direction`` is ``"previous"`` or ``"next"``.
    Key columns must not be null.  The neighbour is null for the first (last) row
    of a key.
    """
    keys, order = list(keys), list(order)
    carried = list(dict.fromkeys([*order, *cols]))
    packed = F.struct(*[F.col(c).alias(c) for c in carried])
    ts = order[0]
    d = df.withColumn(BUCKET, time_bucket(ts, bucket_micros))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c) for c in order])
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    sort_key = F.struct(*[F.col(c) for c in order])
    if direction == "previous":
        local = F.lag(packed).over(w)
        edge = d.groupBy(*keys, BUCKET).agg(F.max_by(packed, sort_key).alias("_edge"))
        carry = edge.withColumn("_carry", F.lag("_edge").over(wb))
    elif direction == "next":
        local = F.lead(packed).over(w)
        edge = d.groupBy(*keys, BUCKET).agg(F.min_by(packed, sort_key).alias("_edge"))
        carry = edge.withColumn("_carry", F.lead("_edge").over(wb))
    else:
        raise ValueError(direction)
    carry = carry.select(*keys, BUCKET, "_carry")
    withn = d.withColumn("_nb", local)
    joined = withn.join(carry, [*keys, BUCKET], "left")
    nb = F.coalesce("_nb", "_carry")
    kept = [c for c in df.columns]
    return joined.select(*kept, *[nb[c].alias(prefix + c) for c in carried])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str, out: str,
                  bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of the key up to and including this one.

    ``order`` must order rows totally within a key (add a unique tie-breaker).
    """
    keys, order = list(keys), list(order)
    v = F.col(value) if isinstance(value, str) else value
    d = df.withColumn(BUCKET, time_bucket(order[0], bucket_micros)).withColumn("_v", v.cast("long"))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    local = d.withColumn("_local", F.sum("_v").over(w))
    totals = d.groupBy(*keys, BUCKET).agg(F.sum("_v").alias("_tot"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(wb), F.lit(0))).select(*keys, BUCKET, "_off")
    return (
        local.join(offsets, [*keys, BUCKET], "left")
        .withColumn(out, F.col("_local") + F.col("_off"))
        .drop("_v", "_local", "_off", BUCKET)
    )


def gap_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], max_gap_micros: int, out: str = "group_no",
               inclusive: bool = True, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Number consecutive rows into groups: a new group starts where the time since the previous row
    exceeds ``max_gap_micros`` (``inclusive``: a gap of exactly the limit stays in the group)."""
    ts = order[0]
    with_prev = with_neighbour(df, keys, order, [ts], prefix="_gp_", bucket_micros=bucket_micros)
    with_prev = with_prev.drop(*["_gp_" + c for c in order[1:]])
    gap = micros(ts) - micros("_gp_" + ts)
    starts = F.col("_gp_" + ts).isNull() | ((gap > max_gap_micros) if inclusive else (gap >= max_gap_micros))
    flagged = with_prev.withColumn("_start", starts.cast("long")).drop("_gp_" + ts)
    return running_total(flagged, keys, order, "_start", out, bucket_micros).drop("_start")


def with_next_match(df: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, event_ts: str, cols: Sequence[str],
                    bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``event_ts`` and ``cols`` of the first row of ``events`` with the same ``keys`` at or after ``ts``.

    At equal times the row with the smallest ``cols`` is taken.  The added columns are null if no
    event follows.  Key columns and ``event_ts`` must not be null.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(ts).alias("_at"), F.struct(*df.columns).alias("_row"))
    marks = events.select(*keys, F.col(event_ts).alias("_at"), F.struct(event_ts, *cols).alias("_event"))
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn(BUCKET, time_bucket("_at", bucket_micros))
    late_first = [F.col("_at").desc(), F.col("_event").isNull(), F.col("_event").desc()]
    w = Window.partitionBy(*keys, BUCKET).orderBy(*late_first).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    first = both.groupBy(*keys, BUCKET).agg(F.min("_event").alias("_first"))
    carry = first.select(*keys, BUCKET, F.last("_first", ignorenulls=True).over(later).alias("_carry"))
    found = both.withColumn("_found", F.last("_event", ignorenulls=True).over(w)).filter(F.col("_row").isNotNull())
    event = F.coalesce("_found", "_carry")
    return found.join(carry, [*keys, BUCKET], "left").select("_row.*", *[event[c].alias(c) for c in [event_ts, *cols]])
