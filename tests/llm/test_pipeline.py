import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpulse.llm.tokens import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, repeats string, site_quality int, length int, piece string"


def corpus():
    """Invented documents: plain prose, junk, exact and near copies, a shared passage, rows without id or text."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), n)) for n in rng.integers(2, 10, 4000)]
    prose = {k: list(rng.choice(words, rng.integers(80, 160))) for k in range(200)}
    passage = list(rng.choice(words, 60))
    prose[20][30:30], prose[40][10:10] = passage, passage
    good = {k: " ".join(w) for k, w in prose.items()}
    near = " ".join([*prose[5][:-1], "changed"])
    junk = {300 + k: " ".join(rng.choice(["$$$", "WIN", "###", "click|", "100%"], 90)) for k in range(100)}
    copies = [(600, good[3]), (601, near), (602, None), (603, "")]
    unnamed = " ".join(rng.choice(words, 100))
    return good, [*good.items(), *junk.items(), *copies, (None, unnamed)], unnamed, junk


def write(spark, folder, rows, labels):
    site = lambda k: f"site{(k or 0) % 3}.example"
    spark.createDataFrame([(k, t, "en", site(k), len(t or ""), "own", 1, 2, "p") for k, t in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def without_earlier(texts, length=200):
    """Remove each byte that a string of ``length`` bytes met earlier covers."""
    seen, out = set(), []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if text[k:k + length] in seen:
                gone[k:k + length] = True
            seen.add(text[k:k + length])
        out.append("".join(c for c, g in zip(text, gone) if not g))
    return out


def test_result_equals_a_plain_version(spark, tmp_path):
    good, rows, unnamed, junk = corpus()
    write(spark, str(tmp_path), rows, [(k, 1, 0) for k in good] + [(k, 0, 0) for k in junk])
    got = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        got[r["doc_id"]].append((r["piece"], r["length"], r["ids_crc32"]))
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = {}
    for k, text in zip([None, *good], without_earlier([unnamed, *good.values()])):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want[k] = [(0, len(ids), zlib.crc32(ids.tobytes()))]
    assert len(good[40]) - len(without_earlier([good[20], good[40]])[1]) > 200
    assert got == want


def test_no_documents(spark, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    good, rows, _, junk = corpus()
    write(spark, str(tmp_path), rows, [(k, 1, 0) for k in good] + [(k, 0, 0) for k in junk])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes
        assert out.where((F.col("repeats") != "own") | (F.col("site_quality") != 1)).isEmpty()
