"""Groups of near copies: an exact join of documents on the Jaccard similarity of their word shingles.

Two sets whose similarity is at least 3/4 differ in at most a seventh of their sizes' sum.
The space of shingle hashes is cut into segments, more of them for larger sets, so most
segments of a linked pair are equal.  Each document may therefore index only as many
segments as differences are allowed, plus one, and still meets all its partners.  It spends
this budget where it costs least: on the segments that hold its rarest shingles, by counts
over the whole corpus.  Short documents with too few filled segments also index their
segments with any one shingle left out.

Documents that meet are compared exactly.  First each is compared with one centre of its
segment's documents; then only those that are still in different groups are compared.
Pairs are compared only if their sketches (the parity of the shingles in each of 2048 bins)
differ in no more bins than the sets may differ in shingles.  Documents with equal sets take part
as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import components, documents, marked, saved, whole_groups
from fleetpulse.llm.words import Texts, batches, mix

WORDS = 5
CLASSES, CHUNKS, BINS = 1 << 20, 64, 2048
#: Segments indexed per bucket of the join, on average.
BUCKET = 2_000_000
_SALT = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sorted distinct shingle hashes in a row, and where each text's begin (one more entry for the end)."""
    t = Texts([text.lower() for text in texts])
    first, h = t.windows(words)
    owner = t.text_of_word[first]
    short = np.flatnonzero((t.n_words > 0) & (t.n_words < words))
    if len(short):
        hashes, n = t.word_hashes(), t.n_words[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            own = n > k
            whole[own] = mix(whole[own] * _SALT + hashes[t.first_word[short[own]] + k] + np.uint64(1))
        order = np.argsort(np.concatenate([owner, short]), kind="stable")
        owner, h = np.concatenate([owner, short])[order], np.concatenate([h, whole])[order]
    start = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(start[:-1], start[1:]):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], np.concatenate(([0], np.cumsum(new)))[start]


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=total[1:])
    return total[start[1:]] - total[start[:-1]]


def set_keys(h: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return mix(_sums(mix(h ^ _SALT), start) + np.diff(start).astype(np.uint64)).view(np.int64)


def parities(h: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` bits per set: whether it has an odd number of shingles in the bin."""
    out = np.zeros((len(start) - 1, BINS), np.uint8)
    of = np.repeat(np.arange(len(out)), np.diff(start))
    np.add.at(out.reshape(-1), of * BINS + ((h >> np.uint64(20)) % np.uint64(BINS)).astype(np.int64), np.uint8(1))
    return np.packbits(out & 1, axis=1)


def _measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's set in short, then how many of the task's sets hold shingles of each hash class.

    ``counts`` is the parity sketch in the first kind of row (``chunk`` -1).
    """
    counts = np.zeros(CLASSES, np.int64)
    for part in parts:
        for first, texts in batches(part["text"]):
            h, start = shingle_sets(texts)
            counts += np.bincount((h % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
            yield pd.DataFrame({"doc_id": part["doc_id"].iloc[first:first + len(texts)].astype("Int64").array,
                                "n_shingles": np.diff(start), "set_key": set_keys(h, start), "chunk": -1,
                                "counts": [bits.tobytes() for bits in parities(h, start)]})
    for k, own in enumerate(np.split(counts, CHUNKS)):
        if own.any():
            yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "n_shingles": 0, "set_key": 0, "chunk": k,
                                "counts": [own.astype("<u4").tobytes()]})


def _add(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, "<u4").astype(np.int64) for x in part["counts"])
    return pd.DataFrame({"chunk": [key[0]], "counts": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})


def _segments(h: np.ndarray, start: np.ndarray, counts: np.ndarray, band: np.ndarray, cells: np.ndarray,
              budget: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the ``budget`` cheapest segments of each set, and the sets they belong to.

    A set's universe is cut into ``cells`` ranges of hashes.  All sets order segments alike
    (rarest shingle's count, then content), so the first segment two sets share is among the
    first ``budget`` of both.
    """
    n = np.diff(start)
    owner = np.repeat(np.arange(len(n)), n)
    cell = ((h >> np.uint64(32)) * cells[owner].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(h), bool)
    new[1:] = (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size, of = np.diff(np.append(first, len(h))), owner[first]
    spread = mix(h + _SALT)
    content = _sums(spread, np.append(first, len(h)))
    place = mix(cell[first] * _SALT + band[of].astype(np.uint64))
    cost = np.minimum.reduceat(counts[(h % np.uint64(CLASSES)).astype(np.int64)], first)
    signature = mix(content ^ place)
    order = np.lexsort((signature, cost, of))
    filled = np.bincount(of, minlength=len(n))
    rank = np.empty(len(of), np.int64)
    rank[order] = np.arange(len(of)) - np.repeat(np.cumsum(filled) - filled, filled)
    own = rank < budget[of]
    out, owners = [signature[own]], [of[own]]
    scarce = (filled < budget)[of] & (size > 1)  # too few filled segments: leave out one shingle at a time
    if scarce.any():
        of_token = np.repeat(np.arange(len(first)), size)
        token = np.flatnonzero(scarce[of_token])
        seg = of_token[token]
        out.append(mix((content[seg] - spread[token]) ^ place[seg]))
        owners.append(of[seg])
    return np.concatenate(out), np.concatenate(owners)


def signatures(h: np.ndarray, start: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each set indexes: in the band of its size, and at the seams to the next bands that partners may lie in."""
    n = np.diff(start)
    band = np.floor(np.log2(np.maximum(n, 1)) / 2).astype(np.int64)
    low, high = 4**band, 4**(band + 1)
    most = n * 4 // 3
    views = [(n > 0, 2 * band, high // 2 + 1, (n + np.minimum(most, high - 1)) // 7 + 1),
             ((n > 0) & (most >= high), 2 * band + 1, high * 2 // 3 + 1, (n + most) // 7 + 1),
             ((n > 0) & ((low - 1) * 4 // 3 >= n), 2 * band - 1, low * 2 // 3 + 1, (n + low - 1) // 7 + 1)]
    sigs, owners = [], []
    for own, name, cells, budget in views:
        which = np.flatnonzero(own)
        if len(which):
            sizes = n[which]
            at = np.concatenate(([0], np.cumsum(sizes)))
            rows = np.repeat(start[which] - at[:-1], sizes) + np.arange(at[-1])
            s, of = _segments(h[rows], at, counts, name[which] + 1, cells[which], budget[which])
            sigs.append(s)
            owners.append(which[of])
    return (np.concatenate(sigs), np.concatenate(owners)) if sigs else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _packed(signatures: np.ndarray) -> bytes:
    """The low six bytes of each signature: enough within a bucket, as sets that meet are compared anyway."""
    return signatures.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _meetings(docs: DataFrame, counts: np.ndarray, buckets: int) -> DataFrame:
    """Distinct lists ``owners`` of the set keys that share a signature."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # CLASSES numbers, whatever the corpus

    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for part in parts:
            for _, texts in batches(part["text"]):
                h, start = shingle_sets(texts)
                keys = set_keys(h, start)
                fresh = np.zeros(len(keys), bool)
                for k, key in enumerate(keys.tolist()):
                    if key not in seen:
                        fresh[k] = True
                        seen.add(key)
                s, of = signatures(h, start, shared.value)
                s, of = s[fresh[of]], of[fresh[of]]
                bucket = ((s >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((of, bucket))
                s, of, bucket = s[order], of[order], bucket[order]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[b], cuts[b + 1])
                    who, times = np.unique(of[own], return_counts=True)
                    rows.append((b, _packed(s[own]), keys[who].tobytes(), times.astype("<u4").tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "signatures", "keys", "times"])

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        s = _unpacked(b"".join(part["signatures"]))
        owner = np.repeat(np.frombuffer(b"".join(part["keys"]), np.int64), np.frombuffer(b"".join(part["times"]), "<u4"))
        order = np.lexsort((owner, s))
        s, owner = s[order], owner[order]
        new = np.ones(len(s), bool)
        new[1:] = (s[1:] != s[:-1]) | (owner[1:] != owner[:-1])
        s, owner = s[new], owner[new]
        first = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
        size = np.diff(np.append(first, len(s)))
        found = {owner[a:a + n].tobytes() for a, n in zip(first[size > 1].tolist(), size[size > 1].tolist())}
        return pd.DataFrame({"owners": pd.Series([np.frombuffer(x, np.int64) for x in found], dtype=object)})

    rows = docs.select("text").mapInPandas(index, "bucket int, signatures binary, keys binary, times binary")
    return rows.groupBy("bucket").applyInPandas(meet, "owners array<long>").distinct()


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches do not rule out a link, so that fewer texts need to travel."""
    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            one, two = (np.frombuffer(b"".join(part[c]), np.uint8).reshape(len(part), -1) for c in ("sketch_a", "sketch_b"))
            differ = np.bitwise_count(one ^ two).sum(1, dtype=np.int64)
            yield part.loc[differ <= (part["n_a"] + part["n_b"]).to_numpy() // 7, ["a", "b"]]

    sets = classes.select("set_key", "n", "sketch")
    return (pairs.join(sets.toDF("b", "n_b", "sketch_b"), "b").join(sets.toDF("a", "n_a", "sketch_a"), "a")
            .mapInPandas(judge, "a long, b long"))


def _linked(docs: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int, crowd: int = 256) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose sets are similar enough, by comparing the texts.

    Texts travel to their pair's first set; one with more than ``crowd`` partners is copied to several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / crowd).alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
    roles = (dealt.select("a", "part", F.col("b").alias("set_key"), F.lit(1).alias("role"))
             .union(dealt.select("a", "part", F.col("a").alias("set_key"), F.lit(0).alias("role")).distinct()))
    wanted = roles.join(classes.select("set_key", "doc_id"), "set_key")

    def compare(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, centre = None, None
        for part in batches_:
            for first, texts in batches(part["text"]):
                h, start = shingle_sets(texts)
                keys, own, out = set_keys(h, start), part.iloc[first:first + len(texts)], []
                for k, (a, salt, key, role) in enumerate(zip(own["a"], own["part"], own["set_key"], own["role"])):
                    if keys[k] != key:  # another text under the same id
                        continue
                    this = h[start[k]:start[k + 1]]
                    if role == 0:
                        group, centre = (a, salt), this
                    elif group == (a, salt):
                        at = np.searchsorted(centre, this)
                        both = int((centre[np.minimum(at, len(centre) - 1)] == this).sum())
                        if 100 * both >= percent * (len(this) + len(centre) - both):
                            out.append((a, key))
                yield pd.DataFrame(out, columns=["a", "b"]).astype("int64")

    near = docs.select("doc_id", "text").where(marked(wanted.select("doc_id"))(F.col("doc_id")))
    return (near.join(wanted, "doc_id").repartition("a", "part")
            .sortWithinPartitions("a", "part", "role").select("a", "part", "set_key", "role", "text")
            .mapInPandas(compare, "a long, b long"))


def _close(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs in different groups whose sketches do not rule out a link."""
    for rows in whole_groups(parts, ["met", "one", "two"], 2048):
        keys, roots, n = (rows[c].to_numpy() for c in ("node", "root", "n"))
        bits = np.unpackbits(np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1), axis=1)
        signs, out = 1 - 2 * bits.astype(np.float32), []
        group = rows[["met", "one", "two"]].to_numpy()
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
        for first, stop in zip([0, *cuts], [*cuts, len(rows)]):
            for at in range(first, stop, 512):
                own, all_ = slice(at, min(at + 512, stop)), slice(first, stop)
                differ = (BINS - signs[own] @ signs[all_].T) / 2
                a, b = np.nonzero((differ <= (n[own, None] + n[all_]) // 7) & (roots[own, None] != roots[all_]))
                out.append(np.stack([keys[own][a], keys[all_][b]], 1))
        pairs = np.concatenate(out)
        yield pd.DataFrame(np.unique(pairs[pairs[:, 0] < pairs[:, 1]], axis=0), columns=["a", "b"])


def _still_apart(met: DataFrame, roots: DataFrame, classes: DataFrame, block: int = 4096) -> DataFrame:
    """Distinct pairs of sets that met, are in different groups and may be similar enough.

    Sets that met in great numbers are dealt into blocks, and each two blocks are one task's work.
    """
    group = (met.select(F.xxhash64("owners").alias("met"), F.size("owners").alias("many"), F.explode("owners").alias("node"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    split = group.groupBy("met").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("met")
    blocks = F.ceil(F.col("many") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (group.join(split, "met").join(classes.select(F.col("set_key").alias("node"), "n", "sketch"), "node")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    cells = dealt.select("met", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "root", "n", "sketch")
    return (cells.repartition("met", "one", "two").sortWithinPartitions("met", "one", "two")
            .mapInPandas(_close, "a long, b long").distinct())


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are lower-cased (A-Z) and five in a row make a shingle; fewer words are one shingle.
    Documents link when their sets' intersection is at least ``percent`` (75 or more) of the
    union; a component is named by its smallest id.  Null, empty and blank texts link with
    nothing.  A row without an id takes the component of its exact copies, or null.
    """
    if percent < 75:
        raise ValueError("segments are laid out for a similarity of 75 percent or more")
    measured = saved(docs.select("doc_id", "text").mapInPandas(
        _measure, "doc_id long, n_shingles long, set_key long, chunk int, counts binary"), "shingle-sets")
    sets = measured.where("chunk < 0").select("doc_id", "n_shingles", "set_key", F.col("counts").alias("sketch"))
    counts = np.zeros((CHUNKS, CLASSES // CHUNKS), np.int64)
    for r in measured.where("chunk >= 0").select("chunk", "counts").groupBy("chunk").applyInPandas(_add, "chunk int, counts binary").collect():
        counts[r["chunk"]] = np.frombuffer(r["counts"], "<u4")
    classes = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "set-classes")
    total = classes.agg(F.sum("n")).first()[0] or 0
    met = saved(_meetings(docs.where("doc_id is not null"), counts.ravel(), max(1, -(-total // (2 * BUCKET)))), "meetings")

    stars = met.select(F.element_at("owners", 1).alias("a"), F.explode(F.slice("owners", 2, 2**31 - 1)).alias("b")).distinct()
    stars = saved(_plausible(stars, classes), "pairs")
    links = saved(_linked(docs, classes, stars, percent), "links-found")
    roots = components(links)

    rest = saved(_still_apart(met, roots, classes).join(stars, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        roots = components(links.union(_linked(docs, classes, rest, percent)))

    named = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(least, "root").select("set_key", "component_id")
    out = sets.drop("sketch").join(by_set, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Rows without an id come after all ids below 2**62, in an order made from their texts: one
    stays if its group has no such id.  Null, empty and blank texts are in no group and all stay.
    """
    unnamed = F.lit(2**63 - 1) - F.pmod(F.xxhash64("text"), F.lit(2**62))
    groups = near_copy_groups(docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), "text"))
    kept = saved(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_kept")).agg(F.max("n_shingles").alias("_shingles")), "first-copies")
    named = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
    others = docs.where("doc_id is null").withColumn("_name", unnamed).join(kept, F.col("_name") == F.col("_kept"))
    once = others.where("_shingles > 0").dropDuplicates(["_name"])
    return named.union(others.where("_shingles = 0").union(once).select(*docs.columns)).select(*docs.columns)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document of a store belongs to."""
    return near_copy_groups(documents(spark, folder))
