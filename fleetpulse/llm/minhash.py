"""Groups of near duplicates by MinHash signatures, each link confirmed on the full sets of word shingles.

A document's signature holds the smallest value of its shingles under each of many universal
hash functions; two sets agree in a function with a probability equal to their similarity.
Signatures are cut into bands, and documents with an equal band meet.  Two sets with 85 % of
their union in common agree in some band of five minima but for one pair in ten billion.

Signatures (and the parity of the shingles in each of 2048 bins) rule out most pairs that meet,
so that few texts travel to be compared exactly.  Each document is first compared with its most
similar band centre.  Connected groups then show which documents are still apart, and each is
compared with the few most similar ones of other groups, then with more, until nothing plausible
is left untested.  Documents with equal sets take part as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.near_copies import BINS, parities, set_keys, shingle_sets
from fleetpulse.llm.tables import components, documents, marked, saved, whole_groups
from fleetpulse.llm.words import batches, mix

WORDS, BANDS, ROWS = 3, 40, 5
_rng = np.random.default_rng(85)
FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _rng.integers(0, 2**63, BANDS * ROWS, np.uint64)


def minima(h: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The smallest hash of each set (no set is empty) under each function; one row per function."""
    return np.stack([np.minimum.reduceat(h * a + b, start[:-1]) for a, b in zip(FACTORS, SHIFTS)]) >> np.uint64(24)


def band_keys(lows: np.ndarray) -> np.ndarray:
    """One number per set and band, equal where all minima of the band are; one row per set."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], lows.shape[1], 1)
    for k in range(ROWS):
        keys = mix(keys * FACTORS[0] + lows[k::ROWS])
    return keys.T.view(np.int64)


def _measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for first, texts in batches(part["text"]):
            h, start = shingle_sets(texts, WORDS)
            n = np.diff(start)
            bands, signature = [[]] * len(n), [b""] * len(n)
            filled = np.flatnonzero(n)
            if len(filled):
                lows = minima(h, np.append(start[filled], len(h)))
                short = (lows & np.uint64(255)).astype(np.uint8).T
                for k, keys, own in zip(filled, band_keys(lows), short):
                    bands[k], signature[k] = keys, own.tobytes()
            yield pd.DataFrame({"doc_id": part["doc_id"].iloc[first:first + len(texts)].astype("Int64").array, "n_shingles": n,
                                "set_key": set_keys(h, start), "bands": bands, "signature": signature,
                                "sketch": [bits.tobytes() for bits in parities(h, start)]})


def _may_link(agree: np.ndarray, differ: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may be similar enough, by agreeing minima and differing bins; ``sizes`` are both sets' together.

    Minima agree less often than the similarity says by 0.2 or more for one pair in a trillion.
    """
    return (agree >= (percent / 100 - 0.2) * BANDS * ROWS) & (differ * (100 + percent) <= sizes * (100 - percent))


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that neither signatures nor sketches rule out, with the share of bins that ``differ``."""
    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            agree = (_bytes(part["signature_a"]) == _bytes(part["signature_b"])).sum(1)
            differ = np.bitwise_count(_bytes(part["sketch_a"]) ^ _bytes(part["sketch_b"])).sum(1, dtype=np.int64)
            sizes = (part["n_a"] + part["n_b"]).to_numpy()
            yield part.assign(differ=differ / sizes).loc[_may_link(agree, differ, sizes, percent), ["a", "b", "differ"]]

    sets = classes.select("set_key", "n", "signature", "sketch")
    return (pairs.join(sets.toDF("b", "n_b", "signature_b", "sketch_b"), "b")
            .join(sets.toDF("a", "n_a", "signature_a", "sketch_a"), "a").mapInPandas(judge, "a long, b long, differ double"))


def _still_apart(met: DataFrame, roots: DataFrame, classes: DataFrame, percent: int, width: int, block: int = 4096) -> DataFrame:
    """For each set, its ``width`` most similar ones that share a band and are in other groups, as pairs ``(a, b)``.

    A row of nulls says that some set has more plausible partners than that.  Large bands are
    dealt into blocks, and each two blocks are one task's work.
    """
    group = met.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    split = group.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    dealt = (group.join(split.where("low != high"), "band").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cells = dealt.select("band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "set_key", "root")

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(parts, ["band", "one", "two"], 2048):
            keys, roots_, n = (rows[c].to_numpy() for c in ("set_key", "root", "n"))
            signs = 1 - 2 * np.unpackbits(_bytes(rows["sketch"]), axis=1).astype(np.float32)
            lows, group_ = _bytes(rows["signature"]), rows[["band", "one", "two"]].to_numpy()
            cuts, out, more = np.flatnonzero((group_[1:] != group_[:-1]).any(1)) + 1, [np.zeros((0, 2), np.int64)], False
            for first, stop in zip([0, *cuts], [*cuts, len(rows)]):
                for at in range(first, stop, 512):
                    mine, all_ = slice(at, min(at + 512, stop)), slice(first, stop)
                    differ, sizes = (BINS - signs[mine] @ signs[all_].T) / 2, n[mine, None] + n[all_]
                    may = (roots_[mine, None] != roots_[all_]) & _may_link(np.int64(BANDS * ROWS), differ, sizes, percent)
                    if not may.any():
                        continue
                    share = np.where(may, differ / sizes, np.inf)
                    if width < stop - first:
                        more |= bool((may.sum(1) > width).any())
                        nearest = np.argpartition(share, width - 1, axis=1)[:, :width]
                    else:
                        nearest = np.broadcast_to(np.arange(stop - first), share.shape)
                    a, k = np.nonzero(np.isfinite(np.take_along_axis(share, nearest, 1)))
                    a, b = a + at, nearest[a, k] + first
                    near = _may_link((lows[a] == lows[b]).sum(1), np.int64(0), n[a], percent)
                    out.append(np.sort(np.stack([keys[a[near]], keys[b[near]]], 1), axis=1))
            yield pd.DataFrame(np.unique(np.concatenate(out), axis=0), columns=["a", "b"])
            if more:
                yield pd.DataFrame({"a": [None], "b": [None]}, dtype="Int64")

    return (cells.join(classes.select("set_key", "n", "signature", "sketch"), "set_key")
            .repartition("band", "one", "two").sortWithinPartitions("band", "one", "two").mapInPandas(compare, "a long, b long").distinct())


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int, crowd: int = 256) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough.

    Each pair's texts travel to set ``a``; a set with more than ``crowd`` partners is copied to several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / crowd).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), "b")
    ends = dealt.union(dealt.select("a", "part", F.col("a").alias("b")).distinct()).join(
        classes.select(F.col("set_key").alias("b"), "doc_id"), "b")

    def compare(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, centre = None, None
        for part in rows:
            for first, texts in batches(part["text"]):
                h, start = shingle_sets(texts, WORDS)
                out, own = [], part.iloc[first:first + len(texts)]
                for k, (a, salt, b, key) in enumerate(zip(own["a"], own["part"], own["b"], set_keys(h, start))):
                    this = h[start[k]:start[k + 1]]
                    if b == key == a:
                        place, centre = (a, salt), this
                    elif b == key and place == (a, salt):  # otherwise another text under the same id
                        both = len(np.intersect1d(centre, this, assume_unique=True))
                        if 100 * both >= percent * (len(this) + len(centre) - both):
                            out.append((a, b))
                yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    near = docs.select("doc_id", "text").where(marked(ends.select("doc_id"))(F.col("doc_id")))
    return (near.join(ends, "doc_id").repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
            .select("a", "part", "b", "text").mapInPandas(compare, "a long, b long")).distinct()


def duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are lower-cased (A-Z) and three in a row make a shingle; fewer words are one shingle.
    Documents link when their sets' intersection is at least ``percent`` (85 or more) of the
    union; a group is named by its smallest id, and that document is kept.  Null, empty and
    blank texts link with nothing.  Rows that repeat an id share its fate.  A row without an id
    takes the group of its exact copies and is kept only if there is none.  Other columns are ignored.
    """
    if percent < 85:
        raise ValueError("bands are laid out for a similarity of 85 percent or more")
    sets = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _measure, "doc_id long, n_shingles long, set_key long, bands array<long>, signature binary, sketch binary"), "signatures")
    classes = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("bands", "signature", "sketch")], F.first("n_shingles").alias("n")), "distinct-sets")
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = saved(banded.join(centres.drop("n"), "band"), "met-in-bands")

    stars = _plausible(met.where("a != set_key").select("a", F.col("set_key").alias("b")).distinct(), classes, percent)
    tested = saved(stars.groupBy("b").agg(F.min_by("a", F.struct("differ", "a")).alias("a")).select("a", "b"), "pairs")
    links = saved(_confirmed(docs, classes, tested, percent), "confirmed")
    roots, width, more = components(links), 4, True
    while more:
        found = saved(_still_apart(met.select("set_key", "band"), roots, classes, percent, width), "pairs")
        new = saved(found.where("a is not null").join(tested, ["a", "b"], "left_anti"), "pairs")
        if not new.isEmpty():
            links = links.union(saved(_confirmed(docs, classes, new, percent), "confirmed"))
            roots, tested = components(links), tested.union(new)
        width, more = width * 8, not found.where("a is null").isEmpty()

    named = classes.select("set_key", "doc_id").join(roots.toDF("set_key", "root"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    out = sets.select("doc_id", "n_shingles", "set_key").join(named.join(least, "root").select("set_key", "component_id"), "set_key", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def duplicates_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document of a store belongs to, and whether it is kept."""
    return duplicate_groups(documents(spark, folder))
