import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fleetpulse.llm.resampling import resampled
from tests.llm.conftest import ODD


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, least):
    """Weights, scores and draws in plain Python."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ([x for _, x in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out, may = [], []
    for doc_id, text in rows:
        n, own = features(text, longest)
        weight, score = sum(gain(bucket(f)) for f in own), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            may += [(-score, doc_id)] if n >= least else []
        out.append((doc_id, len(own), weight, score))
    rank = {key: k + 1 for k, key in enumerate(sorted(may)[:len(may) * percent // 100])}
    return Counter((*r, rank.get((-(r[3] or 0), r[0]))) for r in out)


@pytest.mark.parametrize("longest", [1, 3])
def test_same_draw_as_plain_python(spark, longest):
    texts = ["Ledger entries, year-end 2024", "café CAFÉ naïve ünï", "x_y z[0]", "tab\tand\x00null", "東京 is far"]  # invented
    rows = [(k, " ".join(texts[(k + j * j) % 5] for j in range(k % 9))) for k in range(200)]
    target = [texts[0] * 2, texts[4], None, ""]
    got = resampled(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"),
                    percent=30, least_words=5, longest=longest, buckets=50)
    assert Counter(map(tuple, got.collect())) == expected(rows, target, longest, 50, 30, 5)


def test_odd_rows(spark, odd_documents):
    rows = [r for r in ODD if r != (5, "alpha beta")] + [(5, "alpha beta")] * 2
    target = ["word20 word21 x"]
    got = Counter(map(tuple, resampled(odd_documents, spark.createDataFrame([(t,) for t in target], "text string")).collect()))
    assert got == expected(rows, target, 1, 10_000, 10, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(none, none).count() == 0
    assert resampled(spark.createDataFrame([(1, "a b")], none.schema), none).first()["rank"] is None
