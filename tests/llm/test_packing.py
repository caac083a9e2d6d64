import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.packing import non_negative_fit, pack, patterns, plan, token_pieces
from fleetpulse.llm.tables import saved
from fleetpulse.llm.tokens import tokenizer_file
from tests.llm.conftest import ODD


def sequences(rows):
    own = defaultdict(list)
    for r in rows:
        own[r["sequence_id"]].append((r["offset"], r["length"]))
    return own


def assert_gapless(own, capacity):
    for parts in own.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


def test_patterns_and_fit():
    assert sorted(patterns(5, 3)) == [(2, 2, 1), (3, 1, 1), (3, 2), (4, 1), (5,)]
    a = np.array([[1.0, 0, 1], [0, 1, 1]])
    x = non_negative_fit(a, np.array([3.0, 5]))
    assert (x >= 0).all() and np.allclose(a @ x, [3, 5])
    assert non_negative_fit(np.array([[1.0], [-1]]), np.array([-1.0, 1])).tolist() == [0]


@pytest.mark.parametrize("seed,n", [(1, 300), (2, 20_000), (3, 2_000_000)])
def test_plan_places_every_piece_in_few_sequences(seed, n):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(4096, rng.lognormal(6.6, 0.9, n).astype(int) + 1)
    counts = np.bincount(lengths, minlength=4097)
    rows = plan(counts, 4096)
    assert (np.bincount(rows[:, 0], rows[:, 2], minlength=4097) == counts).all()
    used = len(set().union(*(range(s, s + c) for s, c in rows[:, [3, 2]])))
    assert used <= 1.01 * (lengths.sum() / 4096) + 2


def test_documents_are_packed_whole(odd_documents):
    name = tokenizer_file("word_bpe_49k.json")
    rows = pack(saved(token_pieces(odd_documents, name, 512), "test"), 512).collect()
    assert_gapless(sequences(rows), 512)
    encode, want = Tokenizer.from_file(name).encode, []
    for doc_id, text in ODD:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, k, s, len(p), zlib.crc32(p.tobytes())) for k, s in enumerate(range(0, len(ids), 512))
                 for p in [ids[s:s + 512]]]
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(want, key=key)


def test_empty_table(odd_documents):
    assert pack(saved(token_pieces(odd_documents.limit(0), tokenizer_file("word_bpe_49k.json")), "test")).count() == 0
