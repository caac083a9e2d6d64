"""Written intermediate tables and gapless numbering, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import give_back
from fleetpulse.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps read the files instead of computing ``df`` again, also after executors are lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def marked(ids: DataFrame, slots: int = 1 << 20):
    """A column function that is true for every value in ``ids`` (one column) and for few others.

    It keeps most rows that an inner join would drop out of the join's shuffle.  What it holds
    are ``slots`` flags, however many ids there are; with very many it drops little.
    """
    own = np.zeros(slots, bool)
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(slots)).cast("int")
    own[[r[0] for r in ids.select(slot(F.col(ids.columns[0]))).distinct().collect()]] = True
    flags = ids.sparkSession.sparkContext.broadcast(own)

    @F.pandas_udf("boolean")
    def known(at: pd.Series) -> pd.Series:
        return pd.Series(flags.value[at.to_numpy()])

    return lambda column: known(slot(column))


def whole_groups(parts: Iterator[pd.DataFrame], key: list[str], least: int) -> Iterator[pd.DataFrame]:
    """Cut the batches of a partition sorted by ``key`` anew, into tables of about ``least`` rows that cut no group.

    A table ends with the first group that fills it, so its size follows the largest group and not the batches.
    """
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= least:
            rows = pd.concat(held, ignore_index=True)
            keys = rows[key].to_numpy()
            begins = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            first = 0
            while (k := np.searchsorted(begins, first + least)) < len(begins):
                yield rows.iloc[first:begins[k]]
                first = begins[k]
            held = [rows.iloc[first:]]  # more rows of its last group may come
            n = len(held[0])
    if n:
        yield pd.concat(held, ignore_index=True)
    give_back()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, whatever a group's size.

    A group is numbered in as many parts as the session has shuffle partitions; the counts
    of the parts before it give each part its first number, so no group is sorted in one task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, "_part"]
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (df.groupBy(*keys).count()
             .select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (df.withColumn("_own", own).join(first, keys)
            .withColumn(name, (F.col("_first") + F.col("_own")).cast("long")).drop("_part", "_own", "_first"))


def components(links: DataFrame) -> DataFrame:
    """Connected groups of the links ``(a, b)``: one row ``(node, root)`` per node, the root being the smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest
    of them, until all nodes hang below their root.  The rounds needed grow with the logarithm
    of a group's width, and no group is ever gathered in one place.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        own = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(own, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                                                 F.struct("a", F.col("least").alias("b")))).alias("e"))
        edges = saved(smaller.select("e.a", "e.b").where("a != b").distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
