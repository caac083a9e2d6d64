import random
import re

import pytest

from fleetpulse.llm.near_copies import first_of_each_group, near_copy_groups
from tests.llm.conftest import ODD


def expected(rows):
    """Brute force: all pairs of documents, then groups."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {d: {d} for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for d in group[b]:
                    group[d] = group[a]
    return {d: (len(sets[d]), min(group[d])) for d in sets}


def edited_copies(seed, texts=12, copies=14):
    """Invented texts of 1 to 400 words, each with copies that have more and more words replaced."""
    rng, rows = random.Random(seed), []
    for _ in range(texts):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 4, 6, 8, 20, 60, 150, 400]))]
        for k in range(copies):
            own = list(words)
            for _ in range(k * len(own) // 60 + k % 2):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(own).title() if k % 3 else "\n".join(own)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    rows = edited_copies(seed)
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected(rows)


def test_odd_rows(spark, odd_documents):
    got = near_copy_groups(odd_documents).collect()
    assert len(got) == len(ODD)
    want = expected([r for r in ODD if r[0] is not None])
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == want
    kept = first_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, (_, c) in want.items() if d == c} | {None}


def test_documents_without_an_id_stay_unless_another_stands_for_them(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))  # invented words
    rows = [(1, text("a")), (None, text("a")), (None, text("a") + " more"), (None, text("b")), (None, text("b")),
            (None, text("c")), (None, text("c") + " more"), (None, text("d")), (None, None), (None, ""), (None, "")]
    kept = [tuple(r) for r in first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted((d or 0, (t or "")[:1]) for d, t in kept) == [(0, ""), (0, ""), (0, ""), (0, "b"), (0, "c"), (0, "d"), (1, "a")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(none).count() == 0
