import numpy as np

from fleetpulse.llm.words import Joined


def test_regular_long_stretches_have_different_hashes():
    # Invented text: each half is the other with its letters swapped, which plain sums modulo 2**64 cannot tell apart.
    a, b = b"a", b"b"
    for _ in range(12):
        a, b = a + b, b + a
    for size in (256, 1024, 2048, 4096):
        for x, y in ((a[:size], b[:size]), (b[:size], a[:size])):
            t = Joined([x, y, x])
            h = t.hashes(t.start, t.end)
            assert h[0] == h[2] != h[1], size


def test_hashes_do_not_depend_on_the_place():
    t = Joined([b"xx" + b"word " * 300, b"word " * 300])
    assert len(np.unique(t.hashes(t.start + [2, 0], t.end))) == 1
