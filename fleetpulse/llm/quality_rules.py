"""Quality rules learned from document statistics.

Each whole text is measured (words, symbols, repeated lines and phrases, capitals ...).  Two
fixed rules reject texts that are too short or mostly repetition; boosted trees, trained on
labelled documents, judge the rest.  More symbols, repeated lines or repeated phrases can
only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.boosting import Forest, fit
from fleetpulse.llm.tables import documents
from fleetpulse.llm.words import Texts, batches, repeated

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["chars_per_word", "symbols_per_word", "dup_line_share", "repeat_share", "marks_per_word", "capital_share",
            "digit_share", "distinct_share", "words_per_line"]
#: Features that may only lower the score.
LOWERING = {1: -1, 2: -1, 3: -1, 4: -1}


def _table(characters: str) -> np.ndarray:
    t = np.zeros(256, bool)
    t[list(characters.encode())] = True
    return t


SYMBOLS, MARKS = _table("#*$%&|<>"), _table("!?;:=_@~^{}[]\\/+")
CAPITALS, DIGITS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")


def measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The columns of ``COUNTS`` and of ``FEATURES`` for each encoded text."""
    t = Texts(texts)
    n, words = len(texts), t.n_words
    ends = np.flatnonzero(t.bytes == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    inside = np.concatenate(([0], np.cumsum(t.in_word)))
    full = inside[ends] > inside[starts]
    starts, ends = starts[full], ends[full]
    text_of_line = np.searchsorted(t.start, starts, "right") - 1
    lines = np.bincount(text_of_line, minlength=n)
    dup_lines = np.bincount(text_of_line[repeated(text_of_line, t.hashes(starts, ends))[1]], minlength=n)
    first, h = t.windows(3)
    twice = first[repeated(t.text_of_word[first], h)[0]]
    in_repeat = np.zeros(len(t.word_start) + 3, bool)
    for k in range(3):
        in_repeat[twice + k] = True
    repeats = np.bincount(t.text_of_word[in_repeat[:len(t.word_start)]], minlength=n)
    again = np.bincount(t.text_of_word[repeated(t.text_of_word, t.word_hashes())[1]], minlength=n)
    chars = t.count(t.in_word & ((t.bytes & 0xC0) != 0x80))
    symbols = t.count(SYMBOLS[t.bytes])
    per = lambda a, b: a / np.maximum(b, 1)
    features = [per(chars, words), per(symbols, words), per(dup_lines, lines), per(repeats, words),
                per(t.count(MARKS[t.bytes]), words), per(t.count(CAPITALS[t.bytes]), chars),
                per(t.count(DIGITS[t.bytes]), chars), per(words - again, words), per(words, lines)]
    return np.stack([words, chars, symbols, dup_lines, repeats], 1), np.stack(features, 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, good, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (those with the lowest id hashes), with their class in ``good``.

    Rows without an id or a class take no part; of several labels for one id, the lowest class counts.
    """
    own = labels.select("doc_id", good.cast("int").alias("good")).dropna().groupBy("doc_id").agg(F.min("good").alias("good"))
    return docs.select("doc_id", "text").join(F.broadcast(own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)), "doc_id")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Forest:
    """Boosted trees for the ``quality`` label, fitted on at most ``sample_rows`` labelled documents."""

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for first, texts in batches(part["text"]):
                _, x = measure(texts)
                good = part["good"].to_numpy()[first:first + len(texts)]
                yield pd.DataFrame({"x": list(x), "good": good, "doc_id": part["doc_id"].to_numpy()[first:first + len(texts)]})

    got = (labelled_sample(docs, labels, F.col("quality") > 0, sample_rows)
           .mapInPandas(rows, "x array<double>, good int, doc_id long").toPandas().sort_values(["doc_id", "good"]))
    x = np.array(got["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, got["good"].to_numpy(float), LOWERING)


VERDICT = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"


def verdict(forest: Forest, least: float = 0.5):
    """A column function of the text: its counts, ``base_failed``, ``score`` and ``kept`` as one struct.

    ``score`` is the estimated probability of good quality; ``least`` is what a document needs.
    Null and empty texts have no words, so the fixed rules reject them.
    """

    @F.pandas_udf(VERDICT)
    def judge(text: pd.Series) -> pd.DataFrame:
        out = [pd.DataFrame(columns=[*COUNTS, "base_failed", "score", "kept"])] if text.empty else []
        for _, texts in batches(text):
            counts, x = measure(texts)
            own = pd.DataFrame(counts, columns=COUNTS)
            own["base_failed"] = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
            own["score"] = 1 / (1 + np.exp(-forest.score(x)))
            own["kept"] = ~own["base_failed"] & (own["score"] >= least)
            out.append(own)
        return pd.concat(out, ignore_index=True)

    return judge


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    return docs.where(verdict(train(docs, labels))(F.col("text"))["kept"])


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a store."""
    docs = documents(spark, folder)
    forest = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", verdict(forest)(F.col("text")).alias("v")).select("doc_id", "v.*")
