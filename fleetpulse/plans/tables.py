"""Writing job results: replace a table, append only new keys, overwrite day partitions.

Plain Parquet folders are the tables.  A job may stop at any point and run again:

* a replaced table is written as a new version beside the old one, and counts only once Spark
  has marked it complete, so readers and reruns always find a whole table;
* appended rows are those whose key is not stored yet;
* tables derived from a day's rows are recomputed for the days that a load touches;
* what must be compared with the row before it continues from each key's last stored row;
* reads name their columns, so a folder that a stopped first write has left behind is an empty table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Versions that this process has written, oldest first, by table.
_written: dict[str, list[str]] = defaultdict(list)
#: Appended tables that this process has made.
_made: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system of the path)."""
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an appended or partitioned table; none before its first complete write."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _versions(spark: SparkSession, path: str, complete: bool) -> list[int]:
    p, fs = _file_system(spark, f"{path}/version=*" + ("/_SUCCESS" if complete else ""))
    found = [f.getPath() for f in fs.globStatus(p) or []]
    return sorted(int((f.getParent() if complete else f).getName().partition("=")[2]) for f in found)


def was_replaced(spark: SparkSession, path: str) -> bool:
    """Whether :func:`replace_table` has completed at least once."""
    return bool(_versions(spark, path, complete=True))


def current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The latest complete version of a replaced table; with a ``schema``, no rows before the first."""
    done = _versions(spark, path, complete=True)
    if not done and schema is not None:
        return spark.createDataFrame([], schema)
    if not done:
        raise FileNotFoundError(f"no complete version of the table {path}")
    return spark.read.parquet(f"{path}/version={done[-1]}")


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole content of the table and return it as read back.

    ``df`` may be derived from the table itself.  The version before stays for readers that
    still use it; older ones go if this process has written them.
    """
    version = f"{path}/version={max(_versions(spark, path, complete=False), default=0) + 1}"
    df.write.parquet(version)
    own = _written[path]
    own.append(version)
    while len(own) > 2:
        p, fs = _file_system(spark, own.pop(0))
        fs.delete(p, True)
    return spark.read.parquet(version)


def perhaps_among(rows: DataFrame, load: DataFrame, key: Sequence[str], flags: int = 1 << 26) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``load``, and few others: those with the same flag, a hash of the key.

    A join with the load then shuffles these instead of all stored rows.  The flags set by the load
    are sent to every task, 64 in a number, so their size is bounded; with very many keys they hold back less.
    """
    flag = F.pmod(F.xxhash64(*key), F.lit(flags))
    bit = "cast(_flag % 64 as int)"
    flagged = lambda df: df.withColumn("_flag", flag).withColumn("_word", F.shiftright("_flag", 6))
    words = flagged(load.select(*key)).groupBy("_word").agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_set"))
    return flagged(rows).join(F.broadcast(words), "_word").filter(f"shiftright(_set, {bit}) & 1 = 1").select(*rows.columns)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, worked out once for all its uses inside the block; until then its rows stay on the executors' disks.

    The rows are stored at once: uses that run at the same time would otherwise each work them out on their own executors.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def append_new(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str],
               partition_by: Sequence[str] = (), key_decides_partition: bool = False) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet in the table; a rerun appends nothing.

    With ``key_decides_partition`` (rows of one key always lie in one partition) only the
    partitions that ``df`` touches are compared, so the work does not grow with the table.
    Returns the rows that were appended (checkpointed, so the same rows are
    written and returned).
    """
    seen = stored(spark, path, df.schema)
    if key_decides_partition:
        df = df.checkpoint(eager=True)
        seen = seen.filter(F.col(partition_by[0]).isin(values_of(df, partition_by[0])))
    seen = seen.select(*key)
    new = df.join(seen, list(key), "left_anti").select(*df.columns).checkpoint(eager=True)
    if not exists(spark, path):
        _made.add(path)
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return new


def drop_partitions(spark: SparkSession, path: str, column: str, values: Sequence) -> None:
    """Delete whole partitions of an appended table that this process has made; any other table is left as it is."""
    for value in values if path in _made else ():
        p, fs = _file_system(spark, f"{path}/{column}={value}")
        fs.delete(p, True)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite); others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def values_of(df: DataFrame, column: str) -> list:
    """The distinct values of a column that has few, such as the days of a load."""
    return [r[0] for r in df.select(column).distinct().collect()]


def refresh_days(spark: SparkSession, load: DataFrame, key: Sequence[str], rows_path: str, path: str,
                 derive: Callable[[DataFrame], DataFrame]) -> None:
    """Add a load to the stored rows and recompute the table derived from them for the days it touches.

    ``load`` has a ``day`` column, and so has what ``derive`` makes of all rows of some days.  Rows
    that belong together may arrive in different loads; any grouping of loads gives the same table.
    """
    days = values_of(load, "day")
    append_new(spark, load, rows_path, key, ["day"], key_decides_partition=True)
    rows = stored(spark, rows_path, load.schema).filter(F.col("day").isin(days))
    overwrite_partitions(derive(rows), path, ["day"])


def continued(spark: SparkSession, load: DataFrame, last_path: str, keys: Sequence[str], at: str) -> DataFrame:
    """The rows of a load together with the last row that earlier loads have left for each key.

    Loads come in the order of ``at``: rows at or before a key's last row were loaded before and are left out.
    """
    last = current(spark, last_path, load.schema).select(*load.columns)
    newer = load.join(last.select(*keys, F.col(at).alias("_last")), list(keys), "left").filter(
        F.col("_last").isNull() | (F.col(at) > F.col("_last")))
    return last.unionByName(newer.select(*load.columns))


def remember_last(spark: SparkSession, rows: DataFrame, last_path: str, keys: Sequence[str], at: str) -> None:
    """Keep each key's last row for the next load; called once the load's results are stored."""
    rest = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), at).alias("_r"))
    replace_table(spark, last.select(*keys, *[F.col("_r")[c].alias(c) for c in rest]).select(*rows.columns), last_path)
