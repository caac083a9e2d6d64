import hashlib
import random

import numpy as np

from fleetpulse.llm.centroids import clusters, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def expected(rows, k, dims, rounds):
    """The same clusters in plain Python whole numbers."""
    x = {i: [int(np.floor(np.float64(1024) * np.float64(np.float32(c)))) for c in v] for i, v in rows}
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    at = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    assign = lambda: {i: min((far(v, c), n) for n, c in enumerate(at)) for i, v in x.items()}
    for _ in range(rounds):
        near = assign()
        own = [[x[i] for i, (_, c) in near.items() if c == n] for n in range(len(at))]
        at = [[sum(v[j] for v in vs) // len(vs) for j in range(dims)] if vs else c for vs, c in zip(own, at)]
    near = assign()
    total = [sum(d for d, c in near.values() if c == n) for n in range(len(at))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    return {i: (c, d, total[c], sum(total), digest[c]) for i, (d, c) in near.items()}


def found(df):
    return {r["vec_id"]: tuple(r)[1:] for r in df.collect()}


def test_same_clusters_as_plain_python(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 320)]
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 7), (903, [None] + [1.0] * 5), (904, [float("nan")] * 6), (905, [float("-inf")] * 6)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], SCHEMA).repartition(5)
    assert found(clusters(df, k=5, dims=6, rounds=4)) == expected(rows, 5, 6, 4)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(7, [1.0, -1.0]), (8, [0.0, 0.0])]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    assert found(clusters(df, dims=2)) == expected(rows, 8, 2, 10)
    assert clusters(df.limit(0), dims=2).count() == 0


def test_very_large_components(spark):
    rows = [(1, [3e6, 0.0]), (2, [-3e6, 0.0]), (3, [3e6, 5.0])]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    assert found(clusters(df, k=1, dims=2)) == {i: (c, d if d < 2**63 else None, *[n if n < 2**63 else None for n in s], h)
                                               for i, (c, d, *s, h) in expected(rows, 1, 2, 10).items()}


def test_nearest_takes_the_smaller_number_on_ties():
    rng = np.random.default_rng(1)
    for size in (3, 500, 2**40):
        x, c = rng.integers(-size, size, (400, 8)), rng.integers(-size, size, (30, 8))
        c[7] = c[3]
        exact = ((x[:, None].astype(object) - c.astype(object)) ** 2).sum(2)
        near, distance = nearest(x, c)
        assert (near == exact.argmin(1)).all() and (distance == exact.min(1)).all()
