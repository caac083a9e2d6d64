"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id.  Boundaries
between shards are found by counting: each round sums the exact bytes between candidate
keys, keeps the interval in which a boundary must lie and splits it further, until the
boundary is as close to its target as asked.  Only counts reach the driver (a few hundred
per boundary and round); documents move once, to the shard they belong to, and are sorted
there: a shard's slots, and the files it is written to, follow the order.

Copies of a text are neighbours in this order and stay in one shard, unless the copies
alone are larger than a stated share of a shard; then the ids divide them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents, free_name, saved

KEY_BITS, STEP_BITS = 63, 9


def _narrow(rows: DataFrame, key: str, targets: list[float], exact: float) -> list[tuple[int, int, float, float]]:
    """For each target (bytes that should lie below): ``(low, high, below, within)`` of its last interval.

    Stops when the interval holds at most ``exact`` bytes or a single key.
    """
    found: dict[int, tuple] = {}
    state = {t: (0, KEY_BITS, 0.0) for t in range(len(targets))}
    while state:
        spans = sorted({(low, bits) for low, bits, _ in state.values()})
        span = F.lit(None).cast("int")
        for i, (low, bits) in enumerate(spans):
            span = F.when(F.shiftright(key, bits) == (low >> bits), i).otherwise(span)
        step = min(STEP_BITS, spans[0][1])
        left = spans[0][1] - step
        sums: dict[int, list] = {}
        for r in (rows.withColumn("_span", span).where("_span is not null")
                  .groupBy("_span", F.shiftright(key, left).alias("_bin"))
                  .agg(F.sum("size").alias("size"), F.min(key).alias("least"), F.max(key).alias("most")).collect()):
            sums.setdefault(r["_span"], []).append((r["_bin"], r["size"], r["least"], r["most"]))
        after = {}
        for t, (low, bits, below) in state.items():
            for b, size, least, most in sorted(sums.get(spans.index((low, bits)), [])):
                if below + size >= targets[t]:
                    if size <= exact or least == most or left == 0:
                        high = most + 1 if least == most else (b + 1) << left
                        found[t] = (least, high, below, size)
                    else:
                        after[t] = (b << left, left, below)
                    break
                below += size
            else:
                found[t] = (2**KEY_BITS - 1, 2**KEY_BITS - 1, below, 0)
        state = after
    return [found[t] for t in range(len(targets))]


def boundaries(keys: DataFrame, shards: int, tolerance: float = 0.001, split_copies: float = 0.05) -> list[tuple[int, int]]:
    """The ``shards - 1`` keys ``(text_key, id_key)`` at which the next shard starts.

    ``tolerance`` and ``split_copies`` are shares of a shard's size: how far a boundary may lie
    from its target, and from which distance on copies of one text are divided.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total or shards < 2:
        return [(0, 0)] * (shards - 1)
    share, out = total / shards, []
    targets = [share * s for s in range(1, shards)]
    for target, (low, high, below, size) in zip(targets, _narrow(keys, "text_key", targets, share * tolerance)):
        if min(target - below, below + size - target) > share * split_copies and high == low + 1:
            one = keys.where(F.col("text_key") == low)
            (least, most, under, within), = _narrow(one, "id_key", [target - below], share * tolerance)
            out.append((low, least if target - below - under <= under + within - target + below else most))
        else:
            out.append((low, 0) if target - below <= below + size - target else (high, 0))
    return sorted(out)


def _keys() -> tuple[Column, Column, Column]:
    """A document's size, and its place in the order that shards are cut from: by text, then by id."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    half = lambda c: F.shiftrightunsigned(F.xxhash64(c), 1)
    return (F.octet_length(raw) + 1).cast("long").alias("size"), half(raw).alias("text_key"), half(F.col("doc_id")).alias("id_key")


def _shard(cuts: list[tuple[int, int]], text: Column, doc: Column) -> Column:
    passed = [((text > a) | ((text == a) & (doc >= b))).cast("int") for a, b in cuts]
    return sum(passed, F.lit(0))


def _sorted(rows: DataFrame, order: list[str]) -> DataFrame:
    """Move rows to where they belong in ``order`` and sort them there; a shard may span several tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give each document a ``shard`` and a ``slot``, its place in the sorted shard, without gaps from 0.

    Expects ``doc_id`` and ``text``; other columns are left out.  ``size`` is the text's bytes
    plus one, so empty and null texts take part with size 1.  Repeated rows are numbered
    apart.  An empty table gives an empty result.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keys = saved(docs.select("doc_id", F.crc32(raw).alias("text_crc32"), *_keys()), "shard-keys")
    placed = keys.withColumn("shard", _shard(boundaries(keys, shards), F.col("text_key"), F.col("id_key")))
    rows = saved(_sorted(placed, ["shard", "text_key", "id_key"]).withColumn("_at", F.monotonically_increasing_id()), "sorted-shards")
    task = F.shiftright("_at", 33).alias("_task")  # ids rise by one within a task and start anew in the next
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("shard", task).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        "shard", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.select("*", task).join(F.broadcast(runs), ["shard", "_task"]).select(
        *keys.columns, "shard", (F.col("_at") + F.col("_shift")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents themselves, with all rows and columns, into one folder per shard: ``path/shard=0`` and so on.

    A shard's files, by name, hold its documents in order.

    If the documents have a column ``shard``, the folders are named ``shard_=0`` and so on.
    """
    cuts, (_, text, doc) = boundaries(saved(docs.select(*_keys()), "shard-keys"), shards), _keys()
    name, by_text, by_id = (free_name(docs, c) for c in ("shard", "text_key", "id_key"))
    placed = docs.withColumns({name: _shard(cuts, text, doc), by_text: text, by_id: doc})
    _sorted(placed, [name, by_text, by_id]).drop(by_text, by_id).write.partitionBy(name).parquet(path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store in 16 shards of near-equal bytes."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
