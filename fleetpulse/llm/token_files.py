"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every id and one
bit that says whether more follows; level 1 holds the next chunk of those ids only, and so
on.  Counting the set bits before a position gives the position one level up, and a
directory of counts every 512 bits makes that a constant amount of work, so any id or run
of ids can be read without decoding what lies before it.

A table of token files is a Parquet dataset of blocks in ascending document order.  A block
holds whole documents, about a million ids together; a longer document has its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents
from fleetpulse.llm.tokens import encoder, tokenizer_file
from fleetpulse.session import new_work_dir

BLOCK_IDS, GROUP = 1 << 20, 512


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of the codes of unsigned ids: ``chunks``, ``more`` (bitmap) and ``counts`` (directory)."""
    levels, rest = [], np.asarray(ids, "<u4")
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ends = np.add.reduceat(more, np.arange(0, len(more), GROUP), dtype=np.uint32) if len(more) else np.zeros(0, "<u4")
        counts = np.concatenate(([0], np.cumsum(ends))).astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "counts": counts.tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def read_ids(levels: list[dict[str, bytes]], start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive), touching only their own chunks and bits."""
    out, where = np.zeros(max(0, stop - start), "<u4"), None
    for shift, level in enumerate(levels):
        if stop <= start:
            break
        chunks = np.frombuffer(level["chunks"], np.uint8, stop - start, start).astype("<u4") << (8 * shift)
        bitmap = np.frombuffer(level["more"], np.uint8)
        group = start // GROUP * GROUP
        bits = np.unpackbits(bitmap[group // 8:(stop + 7) // 8], bitorder="little")[:stop - group]
        first = int(np.frombuffer(level["counts"], "<u4")[group // GROUP]) + int(bits[:start - group].sum())
        own = np.flatnonzero(bits[start - group:])
        if where is None:
            out += chunks
            where = own
        else:
            out[where] += chunks
            where = where[own]
        start, stop = first, first + len(own)
    return out


BLOCK = ("part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
         "levels array<struct<chunks: binary, more: binary, counts: binary>>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts, end each with ``end_id`` and write all ids in ascending ``doc_id`` order.

    A null or empty text has the end id alone.  Null ids come first; repeated rows are kept.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block = TaskContext.get().partitionId(), 0
        end, encode = int(end_id).to_bytes(4, "little"), encoder(tokenizer).encode
        doc_ids, texts, size = [], [], 0

        def row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pd.DataFrame({"part": [part], "block": [block], "n_ids": [len(ids)], "doc_ids": [doc_ids],
                                 "lengths": [[len(t) // 4 for t in texts]], "levels": [pack_ids(ids)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encode(text) + end
                if texts and size + len(ids) > 4 * BLOCK_IDS:
                    yield row()
                    doc_ids, texts, size, block = [], [], 0, block + 1
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(ids)
                size += len(ids)
        if texts:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, BLOCK).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                levels = [x if isinstance(x, dict) else x.asDict() for x in b.levels]
                n = np.asarray(b.lengths, np.int64)
                at = np.cumsum(n) - n
                ids = read_ids(levels, 0, int(b.n_ids))
                crc = [zlib.crc32(ids[s:s + k]) for s, k in zip(at.tolist(), n.tolist())]
                yield pd.DataFrame({"part": b.part, "block": b.block, "at": at, "n_tokens": n, "ids_crc32": crc,
                                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in b.doc_ids], "Int64")})

    files = spark.read.schema(BLOCK).parquet(path)
    rows = files.mapInPandas(read, "part int, block int, at long, n_tokens long, ids_crc32 long, doc_id long")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = files.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select(
        "part", before(Window.orderBy("part")).alias("first"))
    firsts = (sizes.withColumn("own", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
              .select("part", "block", (F.col("first") + F.col("own")).alias("first")))
    return rows.join(firsts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents of a store and report what they hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
