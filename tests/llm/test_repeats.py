import random

import pytest

from fleetpulse.llm import repeats
from fleetpulse.llm.repeats import keep_first_copies, without_repeats
from tests.llm.conftest import ODD


def expected(rows, keep_first, length=200):
    """Brute force: look up the string at every start."""
    where = {}
    raw = sorted({(-1 if d is None else d, (t or "").encode()) for d, t in rows})
    times = {x: sum((-1 if d is None else d, (t or "").encode()) == x for d, t in rows) for x in raw}
    for doc_id, text in raw:
        for p in range(len(text) - length + 1):
            where.setdefault(text[p:p + length], []).extend([(doc_id, p)] * times[doc_id, text])
    out = {}
    for doc_id, text in raw:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            own = where[text[p:p + length]]
            if own[0] != (doc_id, p) if keep_first else len(own) > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc_id] = (kept, len(text) - len(kept), spans)
    return out


def shared_passages(seed):
    """Invented texts that share passages of 150 to 500 bytes, whole copies, and repeats within a text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé ", k=6))
    passages = ["".join(word() for _ in range(rng.randrange(25, 80))) for _ in range(6)]
    rows = []
    for k in range(60):
        parts = [rng.choice(passages)[rng.randrange(30):] if rng.random() < 0.5 else "".join(word() for _ in range(30)) for _ in range(4)]
        rows.append((k, "".join(parts)))
    return rows + [(60, rows[3][1]), (61, "ab" * 300), (62, "z" * 199), (63, "z" * 200), (64, "z" * 201)]


@pytest.mark.parametrize("keep_first", [True, False])
def test_removed_bytes_match_brute_force(spark, keep_first):
    rows = shared_passages(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: tuple(r["repeats"]) for r in without_repeats(docs, keep_first=keep_first).collect()}
    assert {k: (bytes(v[0]), *v[1:]) for k, v in got.items()} == expected(rows, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_crowded_anchors_match_brute_force(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeats, "CROWD", 2)
    rows = shared_passages(6)
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: tuple(r["repeats"]) for r in without_repeats(docs, keep_first=keep_first).collect()}
    assert {k: (bytes(v[0]), *v[1:]) for k, v in got.items()} == expected(rows + rows[:3], keep_first)


def test_common_passage_is_not_compared_in_one_task(spark, monkeypatch):
    ranks = repeats.suffix_ranks

    def bounded(data, length, at):
        assert len(data) < 1 << 20, "too many texts in one task"
        return ranks(data, length, at)

    monkeypatch.setattr(repeats, "suffix_ranks", bounded)
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    passage = "<" + text(400) + ">"
    rows = [(k, text(220) + passage + text(220)) for k in range(6_000)]  # invented texts around one passage
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "repeats.n_removed").collect()
    removed = {r["doc_id"]: r["n_removed"] for r in got}
    assert removed.pop(0) == 0 and len(removed) == 5_999
    assert min(removed.values()) == len(passage) and max(removed.values()) < len(passage) + 12  # neighbours may agree by chance


def test_odd_rows(spark, odd_documents):
    got = without_repeats(odd_documents, keep_first=False).collect()
    want = expected(ODD, False)
    assert len(got) == len(ODD)
    for r in got:
        kept, removed, spans = r["repeats"]
        assert (bytes(kept), removed, spans) == want[-1 if r["doc_id"] is None else r["doc_id"]]


def test_documents_without_an_id_are_cut_by_themselves(spark):
    text = lambda seed, n: "".join(random.Random(seed).choices("abcdefgh", k=n))
    passage = "<" + text(1, 300) + ">"
    rows = [(None, text(2, 500)), (None, "one" + passage), (7, "three " + passage + text(3, 90))]
    got = {bytes(r["repeats"]["kept"]).decode() for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {text(2, 500), "one" + passage, "three " + text(3, 90)}


def test_first_copy_stays(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=400))
    docs = spark.createDataFrame([(1, "one " + passage), (2, "two " + passage), (3, passage), (4, None)], "doc_id long, text string")
    assert {tuple(r) for r in keep_first_copies(docs).collect()} == {(1, "one " + passage), (2, "two"), (4, None)}  # the space is shared too
    assert keep_first_copies(docs.limit(0)).count() == 0


def test_own_column_named_repeats_stays(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))  # invented
    df = spark.createDataFrame([(1, text, "x"), (2, "more " + text, "y"), (3, "short", None)], "doc_id long, text string, repeats string")
    kept = keep_first_copies(df)
    assert kept.columns == df.columns
    assert {tuple(r) for r in kept.collect()} == {(1, text, "x"), (2, "more ", "y"), (3, "short", None)}
