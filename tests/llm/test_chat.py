import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.chat import best_paths, format_conversations, formatted_digests, learned_text, turns_of

# Invented turns: control strings, backslashes, nulls, repeated turns, a long conversation.
TRICKY = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "a\\", "\\\\<|", "<\\|end|>", "[\\INST]", "é🙂\n", "$1 \\1", "", None]
TURNS = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(TRICKY)] + \
        [(2, 0, None, "hi"), (2, 1, "assistant", "same"), (2, 1, "assistant", "same"), (3, None, "us<|text|>er", "x")] + \
        [(4, k, "assistant", f"turn {k}") for k in range(70)] + [(None, 0, "user", "no id"), (None, 1, "assistant", "reply")]


def test_conversations_read_back_whole(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("score", F.lit("clash"))
    got = {r["conv_id"]: r for r in formatted_digests(df).collect()}
    key = lambda r: (r[0] is not None, r[0] or 0)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for _, rows in groupby(sorted(TURNS, key=key), key):
        rows = list(rows)
        r = got.pop(rows[0][0])
        learned = "".join(t or "" for _, _, role, t in rows if role == "assistant")
        assert r["n_turns"] == len(rows)
        assert r["turns_sha256"] == sha("".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in rows))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
    assert not got
    assert formatted_digests(df.limit(0)).count() == 0


def test_best_branches_of_a_tree(spark):
    # a -> b -> d (mean 3), a -> c (mean 1.5), a -> b -> e (mean 2); x answers a message that is gone
    rows = [("t", "a", None, 1.0, "user", "q"), ("t", "b", "a", 3.0, "assistant", "b"), ("t", "c", "a", 2.0, "assistant", "c"),
            ("t", "d", "b", 5.0, "user", "d"), ("t", "e", "b", 2.0, "user", "e"), ("u", "x", "gone", None, "user", "x")]
    df = spark.createDataFrame(rows, "tree string, id string, parent string, score double, role string, text string")
    paths = {}
    for r in best_paths(df, 2).orderBy("depth").collect():
        paths.setdefault((r["tree"], r["branch"]), []).append(r["id"])
    assert paths == {("t", 1): ["a", "b", "d"], ("t", 2): ["a", "b", "e"], ("u", 1): ["x"]}
    out = format_conversations(df, 2).select("tree", "branch", turns_of(F.col("formatted")).alias("turns"),
                                             learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {(r["tree"], r["branch"]): ([t["text"] for t in r["turns"]], r["learned"]) for r in out.collect()}
    assert got == {("t", 1): (["q", "b", "d"], "b"), ("t", 2): (["q", "b", "e"], "b"), ("u", 1): (["x"], "")}


def test_replies_in_a_circle_are_an_error(spark):
    rows = [("t", "a", "b", 0.0), ("t", "b", "a", 0.0), ("t", "c", None, 0.0)]
    with pytest.raises(ValueError, match="circle"):
        best_paths(spark.createDataFrame(rows, "tree string, id string, parent string, score double"))
