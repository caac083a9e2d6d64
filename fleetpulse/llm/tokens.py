"""Fast exact token ids of whole texts from a ``tokenizers`` file.

Texts repeat words far more than they introduce new ones.  A text is cut before each
space that a non-space follows; pre-tokenizers that split on white space never join
characters across such a cut, so the ids of a text are the ids of its words in a row.
Each worker keeps the ids of words it has met and encodes only new ones.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np

_CUT = re.compile(r"(?= (?=\S))")
_LOOSE = re.compile(r" (?:\s|\Z)")
_CONTROL = re.compile(r"[\x00-\x1f\x7f-\x9f]")
_AFTER_SPACE = re.compile(r"\n(?<=\s\n)")
#: Most words: letters, perhaps with a space or line break before and a mark after them.
_PLAIN = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.;:!?]?)")
#: How byte-level pre-tokenizers split when their file names no pattern.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces of letters alone; white space is dropped.
_NO_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> list[str]:
    """Byte-level vocabularies write a byte without a visible character as a letter from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in visible else next(rest)) for b in range(256)]


class Recent(dict):
    """Entries used of late.  A full store starts again empty; entries of the one ``before`` come back when they are used."""

    def __init__(self):
        super().__init__()
        self.before: dict[str, bytes] = {}

    def renew(self) -> None:
        self.before = dict(self)
        self.clear()


class WordEncoder:
    """Encode texts to little-endian unsigned 32-bit ids, remembering words.

    ``max_words`` bounds the memory: words not used for long are forgotten, which costs
    time when they return and never changes a result.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        import json

        import regex
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.model = self.tokenizer.normalizer, self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            steps = json.load(f)["pre_tokenizer"]
        patterns = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        pattern = patterns[0] if patterns else _BYTE_LEVEL
        self.findall = regex.compile(pattern).findall
        self.letters_apart, self.byte_level = pattern == _NO_SPACES, pattern == _BYTE_LEVEL and not self.normalizer
        self.letters = _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        self.first = Recent()
        self.later = Recent()
        self.pieces = Recent()

    def _ids(self, piece: str) -> bytes:
        seen = "".join(map(self.letters.__getitem__, piece.encode()))
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(seen)])

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces.before.get(piece)
            if ids is None:
                ids = self._ids(piece)
            self.pieces[piece] = ids
        return ids

    def _new(self, word: str) -> bytes:
        if self.letters_apart and (plain := _PLAIN.fullmatch(word)):
            letters, mark = plain.groups()
            ids = self._piece(letters.lower() if self.normalizer else letters)
            return ids + self._piece(mark) if mark else ids
        if self.byte_level and word.removeprefix(" ").isalpha():
            return self._ids(word)
        if "<" in word and any(s in word for s in self.special) or _CONTROL.search(word.replace("\n", "")):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if self.normalizer:
            word = word.lower() if word.isascii() and "\n" not in word else self.normalizer.normalize_str(word)
        return b"".join(map(self._piece, self.findall(word)))

    def _find(self, known: Recent, word: str, lead: str) -> bytes:
        found = known.get(word) or known.before.get(word)
        if not found:
            bare = word.rstrip(string.punctuation) if self.byte_level and "<" not in word else word
            if bare != word and bare[-1:].isalpha():  # the pattern cuts between the last letter and the marks
                found = self._find(known, bare, lead) + self._piece(word[len(bare):])
            else:
                found = self._new(word if word[:1] == "\n" else lead + word)
        if len(word) < 64:
            known[word] = found
        return found

    def _of(self, known: Recent, parts: list[str], lead: str) -> list[bytes]:
        ids, k = list(map(known.get, parts)), -1
        for _ in range(ids.count(None)):
            k = ids.index(None, k + 1)
            ids[k] = self._find(known, parts[k], lead)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; a null or empty text has none."""
        if not text:
            return b""
        for store in (self.first, self.later, self.pieces):
            if 2 * len(store) > self.max_words:
                store.renew()
        if _LOOSE.search(text):
            return b"".join(self._of(self.first, _CUT.split(text), ""))
        if "\n" in text and not _AFTER_SPACE.search(text):
            text = text.replace("\n", " \n")  # the last word of a line and the first of the next are two
        head, *rest = text.split(" ")
        return b"".join(self._of(self.first, [head], "") + self._of(self.later, rest, " "))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str, max_words: int = 800_000) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    _ENCODERS[path].max_words = max_words
    return _ENCODERS[path]


def forget() -> None:
    """Free the encoders of this worker process; the next text loads its tokenizer anew."""
    _ENCODERS.clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
