"""Approximate nearest neighbours by cosine: one small-world graph per shard, results merged.

Vectors are dealt into shards of bounded size.  Each shard's graph has several layers: every
vector is in the lowest, and each layer above holds a sixteenth of the one below, so a
search descends from few far-apart vectors to many close ones.  A layer is one flat array of
neighbour numbers, a fixed count per vector, and a shard is one row of a written table.
Searches walk a graph for a whole block of queries at a time.

Vectors that are equal count as one node, which carries the smallest ids of its copies: as
many as a result can name.  Final scores are exact cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved

THINNING = 16


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return (x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]).astype(np.float32)


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries together.

    ``entry`` has starting nodes per query.  Returns up to ``width`` nodes per query, nearest
    first, and their similarities (-1 marks an empty place).
    """
    q, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((q, len(vectors) + 1), bool)
    seen[:, -1] = True
    near = np.full((q, width), -1, np.int64)
    score = np.full((q, width), -np.inf, np.float32)
    done = np.ones((q, width), bool)
    fresh = np.where(np.diff(np.sort(entry, 1), axis=1, prepend=-2) == 0, -1, np.sort(entry, 1))
    alive = np.arange(q)
    while len(alive):
        r = alive[:, None]
        fresh = np.where(seen[r, fresh], -1, fresh)
        seen[r, fresh] = True
        s = np.einsum("qkd,qd->qk", vectors[fresh], queries[alive])
        s[fresh < 0] = -np.inf
        all_near, all_score = np.hstack([near[alive], fresh]), np.hstack([score[alive], s])
        all_done = np.hstack([done[alive], fresh < 0])
        best = np.argsort(-all_score, axis=1, kind="stable")[:, :width]
        own = rows[:len(alive)]
        near[alive], score[alive], all_done = all_near[own, best], all_score[own, best], all_done[own, best]
        open_place = np.argmin(all_done, axis=1)
        more = ~all_done[np.arange(len(alive)), open_place]
        all_done[np.arange(len(alive)), open_place] = True
        done[alive] = all_done
        nodes = near[alive, open_place][more]
        alive = alive[more]
        fresh = links[nodes]
    return near, score


class Graph:
    """Layers of flat neighbour arrays over unit vectors; node numbers follow the vectors' order."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, width: int = 64, batch: int = 256) -> Graph:
        """Insert all vectors.  Layer k holds the first ``n / THINNING**k`` of them; callers give them in random order."""
        n, sizes = len(vectors), []
        while not sizes or sizes[-1] > 4 * THINNING:
            sizes.append(max(1, n // THINNING ** len(sizes)))
        out = cls(vectors, [np.full((m, degree * (1 + (k == 0))), -1, np.int32) for k, m in enumerate(sizes)])
        start = 0
        while start < n:
            stop = min(n, start + min(batch, max(16, start)))
            new = vectors[start:stop]
            entry = np.zeros((stop - start, 1), np.int64)
            for k in range(len(sizes) - 1, -1, -1):
                links = out.layers[k]
                old = min(start, sizes[k])
                count = max(0, min(stop, sizes[k]) - start)
                found = np.zeros((len(new), 0), np.int64)
                if old:
                    found, _ = walk(vectors[:old], links[:old], new, entry, width if count else 4)
                    entry = found[:, :4]
                if count:
                    out._connect(k, start, count, found[:count], degree)
            start = stop
        return out

    def _connect(self, k: int, start: int, count: int, found: np.ndarray, degree: int) -> None:
        """Link new nodes to diverse near ones, and those back to them."""
        links, room = self.layers[k], self.layers[k].shape[1]
        new = np.arange(start, start + count)
        together = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(together, -np.inf)
        mates = np.argsort(-together, 1)[:, :degree]
        mates = np.where(mates == np.arange(count)[:, None], -1, mates + start)
        links[new, :degree] = self._diverse(new, np.hstack([found, mates]), degree)
        source = np.repeat(new, degree)
        target = links[new, :degree].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, n = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), int(n.max()) if len(n) else 0), -1, np.int64)
        back[np.repeat(np.arange(len(touched)), n), np.arange(len(target)) - np.repeat(first, n)] = source
        both = np.sort(np.hstack([links[touched], back]), 1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1  # nodes of one batch may have chosen each other
        full = (both >= 0).sum(1) > room
        if (~full).any():
            packed = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
            links[touched[~full]] = packed[~full][:, :room]
        if full.any():
            links[touched[full]] = self._diverse(touched[full], both[full], room)

    def _diverse(self, nodes: np.ndarray, options: np.ndarray, keep: int) -> np.ndarray:
        """Per node the nearest options that are nearer to it than to any option taken before; then the nearest others."""
        v = self.vectors
        near = np.einsum("qkd,qd->qk", v[options], v[nodes])
        near[(options < 0) | (options == nodes[:, None])] = -np.inf
        order = np.argsort(-near, 1, kind="stable")[:, :4 * keep]
        options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        again = np.zeros(options.shape, bool)
        again[:, 1:] = (options[:, 1:] == options[:, :-1])
        near[again] = -np.inf
        between = np.einsum("qkd,qld->qkl", v[options], v[options])
        taken = np.zeros(options.shape, bool)
        for j in range(options.shape[1]):
            blocked = (taken & (between[:, j] > near[:, j, None])).any(1)
            taken[:, j] = ~blocked & np.isfinite(near[:, j]) & (taken.sum(1) < keep)
        rank = np.argsort(np.where(np.isfinite(near), ~taken, 2), 1, kind="stable")[:, :keep]
        out = np.where(np.isfinite(np.take_along_axis(near, rank, 1)), np.take_along_axis(options, rank, 1), -1)
        return np.hstack([out, np.full((len(out), keep - out.shape[1]), -1, out.dtype)])

    def search(self, queries: np.ndarray, k: int, width: int = 96) -> np.ndarray:
        """Up to ``k`` near nodes per query (-1: none)."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            entry = walk(self.vectors[:len(links)], links, queries, entry, 8)[0]
        return walk(self.vectors, self.layers[0], queries, entry, max(width, k))[0][:, :k]


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of paired rows, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    a, b = a / np.abs(a).max(1, keepdims=True), b / np.abs(b).max(1, keepdims=True)
    dot = lambda x, y: np.einsum("ij,ij->i", x, y)
    return dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))


INDEX = "shard int, size int, vectors binary, ids binary, layers array<binary>, degrees array<int>"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows that can take part, as ``id`` and ``v``: no null or non-finite component, and not all zero."""
    x = F.col(vector_col)
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    return vectors.where(F.col(id_col).isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), x.alias("v"))


def index(rows: DataFrame, copies: int, shard_size: int = 16_384) -> tuple[DataFrame, int]:
    """Build and write the graphs over rows of ``id`` and ``v``; returns the table and the number of shards.

    ``copies`` smallest ids are kept for each distinct vector.
    """
    rank = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    nodes = saved(rows.withColumn("rank", rank).where(F.col("rank") <= copies).groupBy("v")
                  .agg(F.array_sort(F.collect_set("id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // shard_size))

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        order = np.random.default_rng(7).permutation(len(part))
        part = part.sort_values("first").iloc[order]
        v = np.stack(part["v"].to_numpy()).astype(np.float32)
        ids = np.full((len(part), copies), -1, np.int64)
        for k, own in enumerate(part["ids"]):
            ids[k, :len(own)] = own
        graph = Graph.build(unit(v))
        return pd.DataFrame({"shard": [key[0]], "size": [len(v)], "vectors": [v.tobytes()], "ids": [ids.tobytes()],
                             "layers": [[x.tobytes() for x in graph.layers]], "degrees": [[x.shape[1] for x in graph.layers]]})

    dealt = nodes.select(F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"), "v", "ids", F.element_at("ids", 1).alias("first"))
    return saved(dealt.groupBy("shard").applyInPandas(build, INDEX), "graphs"), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_size: int = 16_384, block: int = 1024) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearest is the largest cosine; ties go to the smaller id.  Queries and vectors that are
    null, zero or not finite take no part, nor do vectors of another length than the query's.
    An id that repeats counts once per distinct vector.  All searches of a block of queries
    in a shard are one task's work, so neither side is ever gathered whole.
    """
    rows = usable(vectors, id_col, vector_col).withColumn("size", F.size("v"))
    asked = usable(queries, id_col, vector_col).dropDuplicates(["id"])
    widths = [r["size"] for r in rows.select("size").distinct().collect()]  # one per kind of embedding
    found = None
    for width in sorted(widths):
        own = _nearest(rows.where(F.col("size") == width).drop("size"), asked.where(F.size("v") == width), k, shard_size, block)
        found = own if found is None else found.unionByName(own)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest(rows: DataFrame, asked: DataFrame, k: int, shard_size: int, block: int) -> DataFrame:
    graphs, shards = index(rows, k + 1, shard_size)
    blocks = max(1, -(-asked.count() // block))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for r in part.itertuples(index=False):
                v = np.frombuffer(r.vectors, np.float32).reshape(r.size, -1)
                ids = np.frombuffer(r.ids, np.int64).reshape(r.size, -1)
                graph = Graph(unit(v), [np.frombuffer(x, np.int32).reshape(-1, d) for x, d in zip(r.layers, r.degrees)])
                q = np.array([x["v"] if isinstance(x, dict) else x[1] for x in r.queries], np.float32)
                query_ids = np.array([x["id"] if isinstance(x, dict) else x[0] for x in r.queries], np.int64)
                for at in range(0, len(q), 256):
                    near = graph.search(unit(q[at:at + 256]), k + 1)
                    row, col = np.nonzero(near >= 0)
                    node = near[row, col]
                    score = np.repeat(cosine(q[at + row], v[node]), ids.shape[1])
                    out = pd.DataFrame({"query_id": np.repeat(query_ids[at + row], ids.shape[1]), "vec_id": ids[node].ravel(), "score": score})
                    out = out[(out["vec_id"] >= 0) & (out["vec_id"] != out["query_id"])]
                    yield out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    grouped = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block")
               .agg(F.collect_list(F.struct("id", "v")).alias("queries"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    return grouped.join(graphs, "shard").drop("block", "shard").mapInPandas(search, "query_id long, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
