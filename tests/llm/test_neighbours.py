import numpy as np

from fleetpulse.llm.neighbours import nearest


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    close = centres[rng.integers(0, 60, 3000)] + 0.01 * rng.normal(size=(3000, 32))  # invented clusters of near-equal vectors
    v = np.vstack([close, rng.normal(size=(3000, 32))]).astype(np.float32)
    rows = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "vec_id long, embedding array<float>")
    got = nearest(rows, rows.where("vec_id % 20 = 0")).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = {True: [], False: []}
    for q in range(0, len(v), 20):
        score = unit @ unit[q]
        score[q] = -2
        want = set(np.argsort(-score)[:5].tolist())
        hits[q < 3000].append(len(want & {r["vec_id"] for r in got if r["query_id"] == q}) / 5)
    clustered, spread = np.mean(hits[True]), np.mean(hits[False])
    assert min(clustered, spread) >= 0.9, (clustered, spread)


def test_odd_rows_and_several_shards_match_brute_force(spark):
    rng = np.random.default_rng(6)
    v = {k: rng.normal(size=8).astype(np.float32).tolist() for k in range(300)}
    v[7], v[8] = v[250], v[250]  # ties
    unusable = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [float("inf")] + [1.0] * 7), (404, [None] + [1.0] * 7), (None, v[1])]
    rows = spark.createDataFrame([(k, x, "own", 1) for k, x in [*v.items(), (9, v[9]), *unusable]],
                                 "vec_id long, embedding array<float>, v string, size int")
    got = {}
    for r in nearest(rows, rows.where("vec_id % 10 = 0 or vec_id > 399"), shard_size=64).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    unit = {k: np.array(x, float) / np.linalg.norm(np.array(x, float)) for k, x in v.items()}
    want = {q: sorted(((k, round(float(unit[k] @ unit[q]), 9)) for k in v if k != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 300, 10)}
    assert got == want
    assert [k for k, _ in got[250][:2]] == [7, 8]
    assert nearest(rows.limit(0), rows).isEmpty()
