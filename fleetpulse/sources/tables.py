"""Readers for the stored tables and the landing folders collectors write to.

A store folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading goes through the explicit schemas so column types never depend on what a
collector happened to write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a store folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_landing_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of Parquet files for table ``name``.

    New files are picked up in modification-time order; ``max_files_per_trigger``
    bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


class Store:
    """Lazy access to the tables of one store folder: ``Store(spark, folder).counter_samples``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
