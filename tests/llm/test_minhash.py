import random
import re

import pytest

from fleetpulse.llm.minhash import duplicate_groups
from tests.llm.conftest import ODD


def expected(rows):
    """Brute force: all pairs of documents, then groups."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {d: {d} for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for d in group[b]:
                    group[d] = group[a]
    return {d: (len(sets[d]), min(group[d]), min(group[d]) == d) for d in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    """Invented texts of 1 to 400 words, each with copies that have more and more words replaced."""
    rng, rows = random.Random(seed), []
    for _ in range(14):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 3, 5, 12, 40, 100, 200, 400]))]
        for k in range(16):
            for _ in range(len(words) // 80 + k % 2):  # each copy differs a little more than the one before
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words).title() if k % 3 else "\n".join(words)))
    rng.shuffle(rows)
    want = expected(rows)
    assert len({c for _, c, _ in want.values()}) < len(rows) - 20
    assert found(duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == want


def test_odd_rows(spark, odd_documents):
    got = duplicate_groups(odd_documents)
    assert got.count() == len(ODD)
    assert {d: v for d, v in found(got).items() if d is not None} == expected([r for r in ODD if r[0] is not None])


def test_rows_without_an_id(spark):
    rows = [(1, "one two three four"), (None, "ONE two  three four"), (None, "nothing like it here"), (None, None)]
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["n_shingles"], r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (2, 0, True), (2, 1, False), (2, 1, True)]


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
