"""From delivered counter samples to readings the reports can trust.

A delivered row is a *valid reading* when its counter is in the catalog, its
value is present and a number, and it is not a negative reading of a gauge (a
collector glitch).  Collectors redeliver: rows sharing ``sample_id`` are one
reading, and the copy ingested first is the one kept.  The series of a reading
is ``(server_id, counter_id, instance)`` where ``instance`` is the instance name
with null read as the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ("server_id", "counter_id", "instance")

# Validation reasons, in the order they are checked.
REASONS = ("unknown_counter", "null_value", "nan_value", "negative_gauge")


def catalog_kinds(counters: DataFrame) -> DataFrame:
    """``counter_id, kind, base_counter_id`` of the counter catalog.

    Joined as a plain scan: Spark broadcasts it when its size in bytes allows.
    """
    return counters.select("counter_id", "kind", "base_counter_id")


def instance_of(col: str = "instance_name") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def invalid_reason(kind: Column, value: Column) -> Column:
    """First validation rule a row breaks, null for a valid row (``kind`` null means unknown counter)."""
    return (
        F.when(kind.isNull(), F.lit(REASONS[0]))
        .when(value.isNull(), F.lit(REASONS[1]))
        .when(F.isnan(value), F.lit(REASONS[2]))
        .when((kind == F.lit("gauge")) & (value < 0), F.lit(REASONS[3]))
    )


def classified(samples: DataFrame, counters: DataFrame) -> DataFrame:
    """All delivered rows with ``kind``, ``instance`` and ``reason`` (null when valid)."""
    kinds = catalog_kinds(counters).select("counter_id", "kind")
    return (
        samples.join(kinds, "counter_id", "left")
        .withColumn("instance", instance_of())
        .withColumn("reason", invalid_reason(F.col("kind"), F.col("value")))
    )


def valid_rows(samples: DataFrame, counters: DataFrame, kinds: Sequence[str] | None = None,
               counter_ids: Sequence[int] | None = None) -> DataFrame:
    """Valid delivered rows (copies not yet removed), with ``kind`` and ``instance``.

    ``kinds`` / ``counter_ids`` restrict to some counters; the restriction is a
    plain filter so it reaches the Parquet scan.
    """
    if counter_ids is not None:
        samples = samples.filter(F.col("counter_id").isin(list(counter_ids)))
    cat = catalog_kinds(counters).select("counter_id", "kind")
    if kinds is not None:
        cat = cat.filter(F.col("kind").isin(list(kinds)))
    v = F.col("value")
    return (
        samples.filter(v.isNotNull() & ~F.isnan(v))
        .join(cat, "counter_id", "inner")
        .filter(~((F.col("kind") == F.lit("gauge")) & (v < 0)))
        .withColumn("instance", instance_of())
    )


def one_per_sample(rows: DataFrame) -> DataFrame:
    """Keep one row per ``sample_id``: the copy with the earliest ``ingested_at``.

    Ties on ``ingested_at`` go to the smallest (server, counter, instance, time,
    value), so the pick is deterministic even when two rows share a ``sample_id``
    but disagree.  ``min`` over a struct is a partial aggregate: copies are combined
    map-side before the shuffle on ``sample_id``, which spreads evenly however hot a
    server or series is.  ``rows`` must carry ``ingested_at``; other columns are kept.
    """
    order = ["ingested_at", "server_id", "counter_id", "instance", "collected_at", "value"]
    present = [c for c in order if c in rows.columns]
    rest = [c for c in rows.columns if c not in present and c != "sample_id"]
    best = F.min(F.struct(*[F.col(c) for c in present + rest])).alias("_r")
    return rows.groupBy("sample_id").agg(best).select("sample_id", *[F.col("_r")[c].alias(c) for c in present + rest])


def readings(samples: DataFrame, counters: DataFrame, kinds: Sequence[str] | None = None,
             counter_ids: Sequence[int] | None = None) -> DataFrame:
    """Valid readings, one per ``sample_id``: ``sample_id, server_id, counter_id, instance, collected_at, value, kind``."""
    rows = valid_rows(samples, counters, kinds, counter_ids).select(
        "sample_id", "server_id", "counter_id", "instance", "collected_at", "value", "kind", "ingested_at"
    )
    return one_per_sample(rows).drop("ingested_at")
