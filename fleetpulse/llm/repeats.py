"""Find and remove long passages that occur more than once, byte by byte.

A full suffix array of a corpus does not fit anywhere, so only suffixes that can matter are
sorted.  In every stretch of ``length`` bytes the gram with the smallest hash is its anchor;
equal stretches have equal anchors.  All starts that share an anchor form a run.  Runs whose
whole text is met again are repeats as they are.  Where runs have an anchor in common but
differ, at the edges of a passage, their texts are brought together and their suffixes
sorted by their first ``length`` bytes: among equal ones, the previous smaller position is
an earlier copy.  How far a match goes on beyond ``length`` is not needed and not computed.
An anchor with very many different runs, as at the edges of a licence text, is not brought
together: its starts are grouped by the hash of the bytes that follow, over all tasks.

Either all copies of a passage go, or all but the first in order of ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents, free_name, marked, saved, whole_groups
from fleetpulse.llm.words import Joined, give_back
from fleetpulse.plans.tables import perhaps_among

GRAM, PIECE = 48, 1 << 19
CROWD = 1_000  # different runs of one anchor that one task compares
_TOP = np.uint64(0xFFFFFFFF00000000)


def runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: text, first and last start, hash of the anchor and of the run's whole text."""
    t = Joined(texts)
    n, width = len(t.bytes), length - GRAM + 1
    starts = np.maximum(0, t.end - length + 1 - t.start)
    if not starts.any():
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.int64, np.int64))
    place = np.arange(n - GRAM + 1)
    value = (t.hashes(place, place + GRAM) & _TOP) | place.astype(np.uint64)
    value = np.append(value, np.full(-len(value) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(value, 1).ravel()
    behind = np.minimum.accumulate(value[:, ::-1], 1)[:, ::-1].ravel()
    text = np.repeat(np.arange(len(texts)), starts)
    own = np.repeat(t.start - np.cumsum(starts) + starts, starts) + np.arange(len(text))
    anchor = (np.minimum(behind[own], ahead[own + width - 1]) & ~_TOP).astype(np.int64)
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(own)) - 1
    a = anchor[first]
    return (text[first], own[first] - t.start[text[first]], own[last] - t.start[text[first]],
            t.hashes(a, a + GRAM).view(np.int64), t.hashes(own[first], own[last] + length).view(np.int64))


def _find_runs(length: int):
    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def out(pieces: list[tuple[int, int, bytes]]) -> pd.DataFrame:
            docs, at = np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])
            text, low, high, anchor, content = runs([p[2] for p in pieces], length)
            return pd.DataFrame({"doc": docs[text], "low": low + at[text], "high": high + at[text], "anchor": anchor, "content": content})

        for part in parts:
            pieces, size = [], 0
            for doc, text in zip(part["doc"], part["text"]):
                for at in range(0, len(text), PIECE):  # neighbouring pieces share what no start of the first covers
                    pieces.append((doc, at, text[at:at + PIECE + length - 1]))
                    size += len(pieces[-1][2])
                    if size >= PIECE:
                        yield out(pieces)
                        pieces, size = [], 0
            if pieces:
                yield out(pieces)
            give_back()
    return find


def suffix_ranks(data: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """Rank of the positions ``at`` by the ``length`` (more than 8) bytes that follow; equal bytes, equal ranks."""
    def dense(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.append(False, key[order][1:] != key[order][:-1]))
        return rank

    later = lambda rank, by: np.append(rank[by:], np.zeros(min(by, len(rank)), np.uint64))
    padded, key = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64), np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(data)]
    rank, known = dense(key), 8
    while 2 * known < length:
        rank = dense((rank << np.uint64(32)) | later(rank, known))
        known *= 2
    return dense((rank[at] << np.uint64(32)) | rank[at + length - known])


def _repeated_starts(length: int, keep_first: bool, size: int = 1_000):
    """Compare the texts of runs that share an anchor; yields ``doc``, ``start`` and ``stop`` of what is repeated."""
    def compare(p: pd.DataFrame) -> pd.DataFrame:
        p = p.drop_duplicates(["doc", "low"]).sort_values(["doc", "low"])  # positions follow the texts' order
        low, n = p["low"].to_numpy(), (p["high"] - p["low"] + 1).to_numpy()
        begin = np.cumsum(n + length - 1) - (n + length - 1)
        of = np.repeat(np.arange(len(p)), n)
        inner = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        own = suffix_ranks(np.frombuffer(b"".join(p["text"]), np.uint8), length, begin[of] + inner)
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]  # the place before holds the previous smaller position
        found = np.zeros(len(own), bool)
        found[order[1:]] = same
        if not keep_first:
            found[order[:-1]] |= same
        own = np.flatnonzero(found)
        new = np.append(True, (own[1:] != own[:-1] + 1) | (of[own[1:]] != of[own[:-1]]))[:len(own)]
        first = np.flatnonzero(new)
        a, b = own[first], own[np.append(first[1:], len(own)) - 1] if len(own) else own
        doc = p["doc"].to_numpy()
        return pd.DataFrame({"doc": doc[of[a]], "start": low[of[a]] + inner[a], "stop": low[of[a]] + inner[b] + length})

    def groups(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(parts, ["anchor"], size):
            yield compare(rows)
    return groups


def _starts(length: int, rows: int = 1_000):
    """Every start of the runs, with the hash of the ``length`` bytes that follow."""
    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for k in range(0, len(part), rows):
                p = part[k:k + rows]
                t, low, n = Joined(list(p["text"])), p["low"].to_numpy(), (p["high"] - p["low"] + 1).to_numpy()
                of = np.repeat(np.arange(len(p)), n)
                inner = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                at = t.start[of] + inner
                yield pd.DataFrame({"doc": p["doc"].to_numpy()[of], "low": low[of], "start": low[of] + inner,
                                    "anchor": p["anchor"].to_numpy()[of], "content": t.hashes(at, at + length).view(np.int64)})
    return find


def _repeated_in_crowds(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """What ``_repeated_starts`` finds, without bringing the runs of an anchor together."""
    starts = saved(texts.mapInPandas(_starts(length), "doc long, low long, start long, anchor long, content long"), "starts")
    place = F.struct("doc", "start")
    known = saved(starts.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first != last").select("anchor", "content", "first"), "shared-starts")
    again = starts.join(known, ["anchor", "content"])
    if keep_first:
        again = again.where("doc != first.doc or start != first.start")
    stretch = F.col("start") - F.dense_rank().over(Window.partitionBy("doc", "low").orderBy("start"))  # equal for neighbours
    return (again.select("doc", "low", "start", stretch.alias("stretch")).groupBy("doc", "low", "stretch")
            .agg(F.min("start").alias("start"), (F.max("start") + length).alias("stop")).select("doc", "start", "stop"))


def repeated_places(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Where ``docs`` (``doc``, binary ``text``) repeat ``length`` bytes: one row per document, with arrays ``start`` and ``stop``."""
    found = saved(docs.mapInPandas(_find_runs(length), "doc long, low long, high long, anchor long, content long"), "runs")
    met = saved(found.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    found = perhaps_among(found, met, ["anchor"])  # most anchors occur once; their runs need no shuffle
    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "low", "high")).alias("first"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("runs")).where("runs > 1")
    known = saved(kinds.join(shared.select("anchor", "kinds"), "anchor"), "shared-runs")

    again = found.join(known.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        again = again.where("doc != first.doc or low != first.low")
    again = again.select("doc", F.col("low").alias("start"), (F.col("high") + length).alias("stop"))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            n = part["low"].map(len).to_numpy()
            low, high, anchor = (np.concatenate(list(part[c])) for c in ("low", "high", "anchor"))
            texts = part["text"].to_numpy()
            own = [texts[k][a:b] for k, a, b in zip(np.repeat(np.arange(len(n)), n), low.tolist(), (high + length).tolist())]
            yield pd.DataFrame({"doc": np.repeat(part["doc"].to_numpy(), n), "low": low, "high": high, "anchor": anchor, "text": own})

    def texts(edges: DataFrame) -> DataFrame:
        spans = (edges.groupBy("doc").agg(F.collect_list(F.struct("low", "high", "anchor")).alias("s"))
                 .select("doc", "s.low", "s.high", "s.anchor"))
        return (docs.where(marked(edges.select("doc"))(F.col("doc"))).join(spans, "doc")
                .mapInPandas(cut, "doc long, low long, high long, anchor long, text binary"))

    edges = known.where("kinds > 1").select("anchor", "kinds", "first.*")
    few, crowds = edges.where(F.col("kinds") <= CROWD), edges.where(F.col("kinds") > CROWD)
    compared = (texts(few).repartition("anchor").sortWithinPartitions("anchor")
                .mapInPandas(_repeated_starts(length, keep_first), "doc long, start long, stop long"))
    if not crowds.isEmpty():
        compared = compared.union(_repeated_in_crowds(texts(crowds), length, keep_first))
    return saved(again.union(compared).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("places"))
                 .select("doc", "places.start", "places.stop"), "repeats")


def _without(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """What is left of each text without the places from ``starts`` to ``stops``."""
    out = []
    for t, a, b in zip(text, starts, stops):
        order = np.argsort(a)
        a, reach = np.asarray(a, np.int64)[order], np.maximum.accumulate(np.asarray(b, np.int64)[order])
        first = np.flatnonzero(np.append(True, a[1:] > reach[:-1])[:len(a)])
        low, high = a[first], reach[np.append(first[1:], len(a)) - 1] if len(a) else a
        kept = b"".join([t[x:y] for x, y in zip([0, *high.tolist()], [*low.tolist(), len(t)])])
        out.append((kept, len(t) - len(kept), len(first)))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``docs`` with one more column, the struct ``repeats``: ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    A byte is removed if a string of ``length`` bytes that covers it occurs elsewhere in the
    corpus, in the same document included (``keep_first``: occurs earlier).  ``n_spans`` counts
    the removed stretches.  Null texts read as empty.  An id is expected to name one text: rows
    that repeat it with the same text all lose what the text repeats elsewhere.  So do rows
    without an id, which come first.  If ``docs`` has a column ``repeats``, the new one gets another name; it is always the last.
    """
    names, out = docs.columns, free_name(docs, "repeats")
    cut = F.pandas_udf(_without, "kept binary, n_removed long, n_spans long")
    none = lambda c: F.coalesce(c, F.array().cast("array<bigint>"))
    unnamed = F.lit(-(2**63)) + F.pmod(F.xxhash64("text"), F.lit(2**62))  # before other ids, one for each text
    doc = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    places = repeated_places(docs.select(doc.alias("doc"), raw.alias("text")), length, keep_first)
    rows = docs.withColumn("_touched", marked(places.select("doc"))(doc))
    whole = F.struct(raw.alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    touched = (rows.where("_touched").withColumn("_doc", doc)
               .join(places.select(F.col("doc").alias("_doc"), F.col("start").alias("_start"), F.col("stop").alias("_stop")), "_doc", "left")
               .select(*names, cut(raw, none("_start"), none("_stop")).alias(out)))
    return rows.where("not _touched").select(*names, whole.alias(out)).union(touched)


def keep_first_copies(docs: DataFrame, length: int = 200) -> DataFrame:
    """All documents without the passages they repeat from earlier ones; documents that lose all are dropped.

    Where a cut splits a character, what is left of it goes too, and so do replacement characters.
    """
    cut = without_repeats(docs, length)
    repeats = F.col(cut.columns[-1])
    kept = repeats["kept"]
    rest = F.translate(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")
    changed = repeats["n_removed"] > 0
    return (cut.where(~changed | (F.octet_length(kept) > 0))
            .withColumn("text", F.when(changed, rest).otherwise(F.col("text"))).select(*docs.columns))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a store when every passage of 200 bytes found twice is removed."""
    docs = documents(spark, folder).select("doc_id", "text")
    kept = F.col("repeats.kept")
    return without_repeats(docs, keep_first=False).select(
        "doc_id", (F.octet_length(kept) + F.col("repeats.n_removed")).cast("long").alias("n_bytes"),
        "repeats.n_removed", "repeats.n_spans", F.sha2(kept, 256).alias("kept_sha256"))
