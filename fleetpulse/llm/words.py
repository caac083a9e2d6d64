"""Words, lines and hashes of many texts at once, as numpy arrays.

A batch of texts is laid end to end as UTF-8 bytes.  One running sum of weighted bytes then
gives the hash of any stretch by a subtraction, so words, lines and windows of words are
hashed without a Python loop.  Words are runs of bytes other than space and tab to carriage return.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
#: Weighted sums modulo 2**64 are equal for some regular texts of a thousand bytes and more; stretches from here on are digested.
LONG = 512
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: np.uint64, n: int, known: dict = {}) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept between calls."""
    if len(known.get(base, ())) < n:
        p = np.full(max(n, 1 << 16), base, np.uint64)
        p[0] = 1
        known[base] = np.cumprod(p, dtype=np.uint64)
    return known[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def give_back() -> None:
    """Return freed memory to the system; a worker would otherwise hold it through all later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU's C library has it
    if trim:
        trim(0)


def batches(texts, size: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Cut texts (null: empty) into runs of about ``size`` bytes: ``(first index, encoded texts)``."""
    first, own, n = 0, [], 0
    for k, text in enumerate(texts):
        own.append((text or "").encode("utf-8", "surrogatepass"))
        n += len(own[-1])
        if n >= size:
            yield first, own
            first, own, n = k + 1, [], 0
    if own:
        yield first, own
    give_back()


class Joined:
    """Encoded texts end to end, with the bounds of each."""

    def __init__(self, texts: list[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bytes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.start = np.concatenate(([0], np.cumsum(lengths + 1)[:-1])) if len(texts) else lengths
        self.end = self.start + lengths
        self._sums = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal stretches of bytes, wherever they lie."""
        if self._sums is None:
            n = len(self.bytes)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE[self.bytes] * _powers(_BASE, n), dtype=np.uint64, out=self._sums[1:])
        h = mix((self._sums[end] - self._sums[start]) * _powers(_BACK, len(self.bytes) + 1)[start] + (end - start).astype(np.uint64))
        for k in np.flatnonzero(end - start >= LONG):
            h[k] = int.from_bytes(hashlib.blake2b(self.bytes[start[k]:end[k]], digest_size=8).digest(), "little")
        return h


class Texts(Joined):
    """Joined texts with the bounds of each word."""

    def __init__(self, texts: list[bytes]):
        super().__init__(texts)
        self.in_word = ~SPACE[self.bytes]
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))  # the last byte is a space
        self.word_start, self.word_end = edges[::2], edges[1::2]
        self.first_word = np.searchsorted(self.word_start, np.append(self.start, len(self.bytes)))
        self.n_words = np.diff(self.first_word)
        self.text_of_word = np.repeat(np.arange(len(texts)), self.n_words)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words inside one text, and the windows' hashes."""
        words = self.word_hashes()
        n = max(0, len(words) - size + 1)
        first = np.flatnonzero(self.text_of_word[:n] == self.text_of_word[size - 1:]) if n else np.zeros(0, np.int64)
        h = words[first]
        for k in range(1, size):
            h = mix(h * _BASE + words[first + k])
        return first, h

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[self.end] - sums[self.start]


def repeated(text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which have an equal one before them."""
    order = np.lexsort((h, text))
    same = (np.diff(text[order]) == 0) & (np.diff(h[order]) == 0) if len(h) > 1 else np.zeros(max(0, len(h) - 1), bool)
    later, twice = np.zeros(len(h), bool), np.zeros(len(h), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later
