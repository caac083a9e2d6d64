import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm import quality_rules, site_quality
from fleetpulse.llm.boosting import fit
from fleetpulse.llm.quality_rules import COUNTS, measure
from tests.conftest import data_root

# Invented texts: awkward spacing, repeated lines and phrases, symbols.
TEXTS = ["", "   \n ", "a b c a b c d", "x\nx\n\n x\nx\n", "## | é <b> $ 5% z", "one two three one two\nthree one two three",
         "same line here\nsame line here\nother", "w " * 70, "\n\n", "a\r\nb\r\nb\r\n", "t\x0bu\x0cv", "日本 語 日本 語 日本 語"]


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def test_counts_equal_a_plain_count():
    rng = np.random.default_rng(5)
    texts = TEXTS + ["".join(rng.choice(list("ab \n#é"), 80)) for _ in range(200)]
    assert measure([t.encode() for t in texts])[0].tolist() == [brute(t) for t in texts]


def test_trees_learn_and_obey_their_constraint():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    y = ((x[:, 0] > 0) & (x[:, 1] < 0.5) ^ (rng.random(3000) < 0.02)).astype(float)
    forest = fit(x[:2000], y[:2000], {0: 1, 1: -1})
    assert ((forest.score(x[2000:]) > 0) == (y[2000:] > 0)).mean() > 0.95
    for feature, way in ((0, 1), (1, -1)):
        line = np.tile(x[:50], (40, 1, 1)).transpose(1, 0, 2).copy()
        line[:, :, feature] = np.linspace(-3, 3, 40)
        steps = np.diff(forest.score(line.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (steps * way >= -1e-9).all()


def held_out(spark, folder):
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    part = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2))
    return docs, labels.where(part == 0), labels.where(part == 1)


def test_quality_rules_on_held_out_labels(spark, sf01):
    docs, known, hidden = held_out(spark, sf01)
    verdict = quality_rules.verdict(quality_rules.train(docs, known))
    rows = docs.join(hidden, "doc_id").select("quality", verdict(F.col("text")).alias("v")).select("quality", "v.*").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in rows]) > 0.97


def test_site_classifier_on_held_out_labels(spark):
    docs, known, hidden = held_out(spark, os.path.join(data_root(), "sf0.1"))
    out = site_quality.with_site_quality(docs, site_quality.train(docs, known))
    assert out.count() == docs.count()
    rows = out.join(hidden, "doc_id").select("quality", "toxic", "site_quality.kept").collect()
    clean = [r["kept"] for r in rows if r["quality"] and not r["toxic"]]
    assert np.mean(clean) > 0.97 and not any(r["kept"] for r in rows if not r["quality"])
    assert np.mean([not r["kept"] for r in rows if r["quality"] and r["toxic"]]) > 0.7


def test_neighbours_shift_a_document_and_sparse_sites_hardly_do(spark):
    rows = [(k, "t", "good.example" if k % 2 else "bad.example", "a") for k in range(2000)] + [(9999, "t", "new.example", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")

    class Known:  # half of the documents are judged good, by place
        forest = type("F", (), {"score": staticmethod(lambda x: x)})

        def features(self, texts):
            return np.zeros(len(texts))

    spread = docs.withColumn("text", F.when(F.col("source") == "bad.example", "#" * 9).otherwise("fine"))
    evidence = Known()
    evidence.features = lambda texts: np.array([-2.0 if t.startswith(b"#") else 2.0 for t in texts])
    got = {r["source"]: r["site_quality"] for r in site_quality.with_site_quality(spread, evidence).collect()}
    assert got["good.example"]["score"] > got["good.example"]["own"]
    assert got["bad.example"]["score"] < got["bad.example"]["own"]
    assert abs(got["new.example"]["score"] - got["new.example"]["own"]) < 0.01


def test_awkward_rows_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (5, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    verdict = quality_rules.verdict(quality_rules.train(odd_documents, labels))
    rows = odd_documents.select("text", verdict(F.col("text")).alias("v")).select("text", "v.*").collect()
    assert all([r[c] for c in COUNTS] == brute(r["text"] or "") for r in rows)
    words = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    edges = {words(0, 49): True, words(0, 50): False,  # too few words, just enough
             f"{words(0, 25)} {words(0, 25)} {words(25, 75)}": False,  # half of the words are in repeated phrases
             f"{words(0, 26)} {words(0, 26)} {words(26, 74)}": True}
    judged = spark.createDataFrame(list(edges.items()), "text string, failed boolean").select("failed", verdict(F.col("text")).alias("v"))
    assert all(r["failed"] == r["v"]["base_failed"] for r in judged.collect())
    assert len(rows) == odd_documents.count() and not any(r["kept"] for r in rows if not (r["text"] or "").strip())
    evidence = site_quality.train(odd_documents, labels)
    assert site_quality.with_site_quality(odd_documents, evidence).count() == len(rows)
    for keep in (quality_rules.keep_good, site_quality.keep_good):
        out = keep(odd_documents.limit(0), labels.limit(0))
        assert out.columns == odd_documents.columns and out.count() == 0
