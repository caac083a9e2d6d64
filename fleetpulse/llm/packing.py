"""Pack documents into token sequences of a fixed length with few sequences and no padding to spare.

Only the histogram of piece lengths is planned on the driver; its size depends on the
sequence length, not on the number of documents.  Patterns of a few length classes that
fill a sequence are enumerated, and non-negative least squares finds how often to repeat
each so that together they use up the histogram.  The repeats are rounded and carried out
with real lengths, the last document of a pattern being the longest that still fits; what
remains is packed best fit, longest first.  The plan says which ranks of each length go
where, so every piece finds its place from its own length and rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents, numbered, saved
from fleetpulse.llm.tokens import encoder, forget, tokenizer_file
from fleetpulse.llm.words import give_back

CLASSES, MOST_PARTS = 128, 4


def patterns(total: int, parts: int) -> list[tuple[int, ...]]:
    """All descending tuples of up to ``parts`` positive classes that sum to ``total``."""
    def grow(left, most, parts):
        if left == 0:
            yield ()
        elif parts:
            for k in range(min(left, most), (left - 1) // parts, -1):
                for rest in grow(left - k, k, parts - 1):
                    yield (k, *rest)
    return list(grow(total, total, parts))


def non_negative_fit(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """The x >= 0 with least ``|a x - b|``, by active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, float(np.abs(b).max())):
            break
        used[best] = True
        while used.any():
            own = np.flatnonzero(used)
            s = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if (s > 1e-9).all():
                x[:] = 0
                x[own] = s
                break
            bad = s <= 1e-9
            step = np.min(x[own][bad] / np.maximum(x[own][bad] - s[bad], 1e-12))
            x[own] += step * (s - x[own])
            drop = own[(x[own] <= 1e-9) & bad]
            drop = drop if len(drop) else own[bad][:1]
            used[drop], x[drop] = False, 0
    return x


class _Plan:
    """Placements ``(length, first rank, count, first sequence, offset)`` made so far."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.next, self.capacity = counts.copy(), np.zeros(capacity + 1, np.int64), capacity
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, count)
        self.rooms: list[int] = []

    def put(self, length: int, count: int, sequence: int, used: int) -> None:
        self.rows.append((length, int(self.next[length]), count, sequence, used))
        self.next[length] += count
        self.left[length] -= count

    def keep(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.open:
                self.open[room] = []
                bisect.insort(self.rooms, room)
            self.open[room].append((sequence, count))

    def longest(self, room: int) -> int:
        """The longest length left that fits into ``room``, or 0."""
        own = np.flatnonzero(self.left[:room + 1])
        return int(own[-1]) if len(own) else 0

    def repeat(self, classes: tuple[int, ...], times: int, width: int) -> None:
        """Fill ``times`` new sequences by a pattern, as far as its classes still have documents."""
        groups = [(self.sequences, times, 0)]
        for place, k in enumerate(classes):
            after = []
            for sequence, count, used in groups:
                while count:
                    room = self.capacity - used
                    top = room if place and place == len(classes) - 1 else min(room, k * width)
                    length = self.longest(top)
                    if not length or place < len(classes) - 1 and length <= (k - 1) * width:
                        break
                    n = min(count, int(self.left[length]))
                    self.put(length, n, sequence, used)
                    after.append((sequence + n, 0, 0) if not n else (sequence, n, used + length))
                    sequence, count = sequence + n, count - n
                if count and used:
                    self.keep(self.capacity - used, sequence, count)
            groups = after
        for sequence, count, used in groups:
            self.keep(self.capacity - used, sequence, count)
        self.sequences += times

    def rest(self) -> None:
        """Best fit for what is left, longest first."""
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                at = bisect.bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    each = self.capacity // length
                    full, some = divmod(count, each)
                    for n, size in ((full, each), (1, some)):
                        if n and size:
                            for k in range(size):
                                self.put(length, n, self.sequences, k * length)
                            self.keep(self.capacity - size * length, self.sequences, n)
                            self.sequences += n
                    continue
                room = self.rooms[at]
                sequence, n = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[at]
                k = min(n, count)
                self.put(length, k, sequence, self.capacity - room)
                self.keep(room - length, sequence, k)
                self.keep(room, sequence + k, n - k)


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Placements for ``counts[length]`` pieces of each length up to ``capacity``."""
    out = _Plan(np.asarray(counts, np.int64), capacity)
    width = -(-capacity // CLASSES)
    classes = -(-np.arange(capacity + 1) // width)
    total = capacity // width
    have = np.bincount(classes, out.left, minlength=total + 1)[1:total + 1].astype(float)
    shapes = [p for p in patterns(total, MOST_PARTS) if len(p) > 1 and all(have[k - 1] for k in p)]
    if shapes:
        a = np.zeros((total, len(shapes)))
        for j, p in enumerate(shapes):
            np.add.at(a[:, j], np.array(p) - 1, 1)
        repeats = np.rint(non_negative_fit(a, have)).astype(int)
        for j in sorted(np.flatnonzero(repeats), key=lambda j: shapes[j], reverse=True):
            out.repeat(shapes[j], int(repeats[j]), width)
    out.rest()
    return np.array(out.rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    Offsets in a sequence are gapless from 0.  ``pieces`` is read several times: pass a written table.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[r["length"]] = r["count"]
    places = plan(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = int(counts.max()) + 1
        starts = places[:, 0] * width + places[:, 1]
        for p in batches:
            rank = p.pop("_rank").to_numpy()
            own = places[np.searchsorted(starts, p["length"].to_numpy() * width + rank, "right") - 1]
            yield p.assign(sequence_id=own[:, 3] + rank - own[:, 1], offset=own[:, 4])

    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_rank")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 max_words: int = 800_000, keep_words: bool = True) -> DataFrame:
    """Ids of each whole text and an end id, cut into pieces of at most ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids_crc32``.  A null or empty text is one piece that holds the end id alone.
    ``max_words`` bounds the words each worker remembers: fewer take less memory and more time.
    Without ``keep_words``, workers forget them after each task and leave the memory to later jobs.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer, max_words).encode, int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(own) // 4, zlib.crc32(own)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})
            give_back()
        if not keep_words:
            del encode
            forget()
            give_back()

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, max_words: int = 800_000,
                   keep_words: bool = True) -> DataFrame:
    """Tokenize whole texts and pack their pieces."""
    pieces = token_pieces(docs, tokenizer, capacity, max_words=max_words, keep_words=keep_words)
    return pack(saved(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store in sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
