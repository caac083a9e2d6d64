"""K-means on whole numbers: the same clusters on every run, however the rows are dealt over tasks.

Vectors are turned into whole numbers once.  Each round assigns every vector to its nearest
centroid and sums the vectors of each cluster exactly; only these sums (one number per cluster
and component) reach the driver, which divides them into the next centroids.

Most centroids are ruled out without comparing components.  With ``d`` components, the squared
distance of two vectors is at least ``d`` times the squared difference of their means, plus the
squared difference of their deviations (the lengths of what is left without the mean).
Centroids are sorted by mean, and each vector looks outward from its own mean until the first
part alone exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved

#: Squared distances of vectors with 64 or fewer components below this fit 64 bits.
SMALL = 1 << 27
LONG = 1 << 63


def exact(x: np.ndarray) -> np.ndarray:
    """The same whole numbers in a type in which squared distances cannot overflow."""
    size = max(int(x.max(initial=0)), -int(x.min(initial=0)))
    return x if x.dtype == object or size * size * x.shape[1] < SMALL * SMALL * 64 else x.astype(object)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and the squared distance to it, for each row of ``x``."""
    both = exact(np.concatenate([x, centroids]))
    x, centroids = both[:len(x)], both[len(x):]
    dims, size = x.shape[1], float(np.abs(both).max(initial=0))
    real = both.astype(float)
    mean = real.mean(1)
    deviation = np.sqrt(((real - mean[:, None]) ** 2).sum(1))
    slack = 1 + 1e-12 * dims * size * size  # more than the bounds lose to rounding
    order = np.argsort(mean[len(x):], kind="stable")
    means = np.concatenate([[-np.inf], mean[len(x):][order], [np.inf]])
    right = np.searchsorted(means[1:-1], mean[:len(x)]) + 1
    left = right - 1
    near, best = np.full(len(x), len(centroids)), np.full(len(x), 4 * dims * int(size) ** 2 + 1, x.dtype)
    rows = np.arange(len(x))
    while len(rows):
        below, above = mean[rows] - means[left[rows]], means[right[rows]] - mean[rows]
        downward = below <= above
        bound = dims * np.minimum(below, above) ** 2
        far = best[rows].astype(float) + slack
        going = bound <= far
        rows, downward, bound, far = rows[going], downward[going], bound[going], far[going]
        own = order[np.where(downward, left[rows], right[rows]) - 1]
        left[rows] -= downward
        right[rows] += ~downward
        close = bound + (deviation[rows] - deviation[len(x) + own]) ** 2 <= far
        at, own = rows[close], own[close]
        distance = ((x[at] - centroids[own]) ** 2).sum(1)
        better = (distance < best[at]) | ((distance == best[at]) & (own < near[at]))
        near[at[better]], best[at[better]] = own[better], distance[better]
    return near, best


def _vectors(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("units").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's next place: the floored mean of the vectors nearest to it, or where it was if there are none."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dims + 1), object)
        for batch in batches:
            x = _vectors(batch, dims)
            near, _ = nearest(x, centroids)
            for c in np.unique(near):
                own = exact(x[near == c])
                sums[c] += np.append(own.sum(0).astype(object), len(own))
        cluster, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(component, pa.int32()),
             pa.array([Decimal(int(s)) for s in sums[cluster, component]], pa.decimal128(38, 0))], ["cluster", "component", "total"])

    totals = np.zeros((k, dims + 1), object)
    rows = vectors.select("units").mapInArrow(add, "cluster int, component int, total decimal(38,0)")
    for r in rows.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
        totals[r["cluster"], r["component"]] = int(r["total"])
    return np.array([s[:-1] // s[-1] if s[-1] else c.astype(object) for s, c in zip(totals, centroids)])


def clusters(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 8, dims: int = 64, scale: int = 1024,
             rounds: int = 10, seed: str = "3:") -> DataFrame:
    """Cluster the vectors of ``rows``; one row per vector that takes part.

    Vectors take part if they have exactly ``dims`` components, none null or non-finite; each
    component x becomes floor(``scale`` * x).  The first centroids are the ``k`` vectors whose
    ``seed`` + id have the smallest SHA-256 (all vectors, if fewer; rows without an id are never
    chosen).  After ``rounds`` rounds every vector is assigned once more.  Repeated rows count
    as often as they occur, and other columns of ``rows`` are ignored.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256`` (of the final
    centroid's components, joined by commas).  Distances and sums beyond a long are null.
    """
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    vectors = saved(rows.where((F.size(v) == dims) & ~odd).select(F.col(id).alias("id"), whole.alias("units")), "whole-vectors")
    chance = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = vectors.where("id is not null").orderBy(chance, "units").limit(k).collect()
    centroids = np.array([r["units"] for r in first], np.int64).reshape(-1, dims).astype(object)
    fits = lambda c: c.astype(np.int64) if len(c) and abs(c).max() < SMALL else c
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, fits(centroids))
    last = fits(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distance = nearest(_vectors(batch, dims), last)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(near, pa.int32()), pa.array([Decimal(int(d)) for d in distance], pa.decimal128(38, 0))],
                ["id", "cluster", "exact"])

    kind = vectors.schema["id"].dataType.simpleString()
    own = saved((vectors if first else vectors.limit(0)).mapInArrow(assign, f"id {kind}, cluster int, exact decimal(38,0)"), "clustered")
    inertia = {r["cluster"]: int(r["total"]) for r in own.groupBy("cluster").agg(F.sum("exact").alias("total")).collect()}
    long = lambda n: n if n < LONG else None
    facts = [(c, long(n), long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, n in inertia.items()]
    facts = own.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return own.join(F.broadcast(facts), "cluster").select(  # one row per cluster
        F.col("id").alias(id), "cluster", F.expr("try_cast(exact AS long)").alias("distance"), "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable vector in a store's embeddings."""
    return clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
