"""From raw documents to packed training sequences.

Each stage reads what the one before has written: documents of poor quality go (first by
content and site, then by measured rules), one document of each group of near copies stays,
passages repeated from earlier documents are cut out, and the rest is packed into token
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import near_copies, packing, quality_rules, repeats, site_quality
from fleetpulse.llm.tables import documents, saved
from fleetpulse.llm.tokens import tokenizer_file


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers 4 MB at a time (Spark's own limit is 64): a worker holds each batch several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def classify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _small_batches(spark)
    return site_quality.keep_good(docs, _labels(spark, folder))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _small_batches(spark)
    return quality_rules.keep_good(docs, _labels(spark, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _small_batches(spark)
    return near_copies.first_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _small_batches(spark)
    return repeats.keep_first_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    _small_batches(spark)
    # Workers still hold memory of the stages before and serve later runs, so they remember fewer words, and none for long.
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), max_words=150_000, keep_words=False)


STAGES = [("quality classifier", classify), ("quality rules", apply_rules), ("near copies", drop_near_copies),
          ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take all documents of a store through every stage; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
