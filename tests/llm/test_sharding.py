import os
import zlib
from collections import defaultdict

from fleetpulse.llm.sharding import _keys, shard_documents, write_shards
from fleetpulse.session import new_work_dir
from tests.llm.conftest import ODD


def test_shards_hold_all_rows_with_gapless_slots(odd_documents):
    rows = shard_documents(odd_documents.where("doc_id is null or doc_id <> 6"), 4).collect()
    texts = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in ODD if d != 6)
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == texts
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 4
    assert len(size) == 4 and all(abs(x - mean) < 350 for x in size.values())  # no text is longer


def test_many_copies_of_one_text_are_divided_and_few_stay_together(spark):
    rows = [(k, "copied text " * 5) for k in range(3000)] + [(k, f"own {k} " * 8) for k in range(3000, 6000)]
    rows += [(k, f"pair {k % 100}") for k in range(6000, 6200)]
    out = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    size, pairs = defaultdict(int), defaultdict(set)
    for r in out:
        size[r["shard"]] += r["size"]
        if r["doc_id"] >= 6000:
            pairs[r["text_crc32"]].add(r["shard"])
    assert max(size.values()) < 1.01 * min(size.values())
    assert all(len(s) == 1 for s in pairs.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_written_shards_hold_every_row_as_it_was(spark, odd_documents):
    path = new_work_dir(spark, "written-shards")
    write_shards(odd_documents, path, 3)
    back = spark.read.parquet(path)
    assert back.columns[-1] == "shard_" and back.select("shard_").distinct().count() == 3
    rows = lambda df: sorted(map(str, df.select(*odd_documents.columns).collect()))
    assert rows(back) == rows(odd_documents)


def test_shards_are_sorted(spark):
    docs = spark.createDataFrame([(k, f"text {k % 150}") for k in range(200)], "doc_id long, text string")
    in_shard = defaultdict(list)
    for r in shard_documents(docs, 3).orderBy("shard", "slot").collect():
        in_shard[r["shard"]].append((r["text_key"], r["id_key"]))
    assert len(in_shard) == 3 and all(keys == sorted(keys) for keys in in_shard.values())

    path = new_work_dir(spark, "sorted-shards")
    write_shards(docs, path, 3)
    _, text, doc = _keys()
    for shard, keys in in_shard.items():
        files = sorted(f"{path}/shard={shard}/{f}" for f in os.listdir(f"{path}/shard={shard}") if f.endswith(".parquet"))
        assert [tuple(r) for f in files for r in spark.read.parquet(f).select(text, doc).collect()] == keys
