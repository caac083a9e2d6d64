"""Draw the documents that look most like a target collection, by importance resampling.

Texts are compared by how often they use words and runs of words.  A table of 256 bytes
lower-cases A-Z and blanks all separators in the UTF-8 text, and splitting gives the words.
The CRC-32 of a run continues that of the run before its last word, so longer runs cost one
step each.  Runs are counted in a fixed number of buckets, whatever the vocabulary.

A bucket's gain is the logarithm of how much more often the target uses it than the
documents do.  A document's score is the sum of its features' gains plus random noise made
from its id (Gumbel noise), so taking the highest scores is a draw without replacement with
probabilities in proportion to the importance weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents, saved

#: Digits, lower-case letters and all bytes of other characters stay; A-Z become lower case; the rest separates words.
WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def runs(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words in a text (null: none) and the CRC-32 of every run of 1 to ``longest`` consecutive words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()
    found = [list(map(crc32, words))]
    after = [b" " + w for w in words] if longest > 1 else []
    for size in range(1, longest):
        found.append(list(map(crc32, after[size:], found[-1])))
    return len(words), list(chain(*found))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (a column ``text``) fall in each bucket."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for part in parts:
            for text in part["text"]:
                own = Counter(runs(text, longest)[1])
                np.add.at(total, np.fromiter(own.keys(), np.int64, len(own)) % buckets, np.fromiter(own.values(), np.int64, len(own)))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(documents_: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over document share per bucket, each count raised by one."""
    buckets, all_, wanted = len(target), float(documents_.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_ + buckets) / ((s + 1.0) * (wanted + buckets))))
                     for s, t in zip(documents_.tolist(), target.tolist())], np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score all documents (``doc_id``, ``text``) and rank those drawn to resemble the texts of ``target``.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred (rounded
    down) are drawn: those with the highest ``score``, ties to the smaller id.  ``rank`` counts
    them from 1 and is null for all others.  Null texts have no features and weigh 0.  A row
    without an id counts in the statistics but has no score and is never drawn; repeated rows
    are documents of their own.  Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [runs(text, longest) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "n_words": [n for n, _ in found],
                                "n_features": [len(f) for _, f in found],
                                "weight": [int(gain[np.array(f, np.int64) % buckets].sum()) for _, f in found]})

    weighed = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        weigh, "doc_id long, n_words long, n_features long, weight long"), "weighed-documents")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    order = [F.col("may").desc(), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")]
    scored = weighed.withColumns({"score": F.col("weight") + noise, "may": (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()})
    # Ranges of the order, each of which is numbered by a task of its own.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = saved(scored.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "scored-documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranges.groupBy("part").agg(F.count("*").alias("n"), F.count_if("may").alias("n_may"))
    first = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    drawn = (sizes.agg(F.sum("n_may")).first()[0] or 0) * percent // 100
    rank = F.col("first") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranges.join(first, "part").withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score a store's documents by their likeness to its benchmark texts and draw a tenth of them."""
    return resampled(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
