"""Word pieces of whole texts from a ``sentencepiece`` model, and texts from pieces.

Spaces become marks that belong to the word after them, and no piece reaches from one word
into the next, so a text's pieces are those of its marked words in a row.  Each worker
remembers the words it has met and hands only new ones to the model, many at a time.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import documents
from fleetpulse.llm.tokens import tokenizer_file

MARK = "▁"
_WORDS = re.compile(" *[^ ]+| +$")


class PieceModel:
    """Pieces of a model file for whole texts.

    Characters that no piece holds are written as byte pieces, or as the unknown piece where
    the model has none.  ``max_words`` bounds the remembered words.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that reach over the end of a word")
        self.codes = [i.to_bytes(4, "little") for i in range(len(pieces))]
        self.texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else
                      b"" if model.is_control(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.last_space = self._bytes(model.encode("a ")[len(model.encode("a")):])
        self.max_words, self.known = max_words, {}

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.codes.__getitem__, ids))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that begin with a space; the model puts that one before each text itself."""
        self.known.update(zip(words, map(self._bytes, self.model.encode([w[1:] for w in words], num_threads=1))))
        if " " in self.known:  # a single space at the end of a text
            self.known[" "] = self.last_space

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null and empty texts have none."""
        cut = [_WORDS.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > self.max_words:
            self.known.clear()
        self._learn(list(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character read as the replacement character."""
        text = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace")[1:]


_MODELS: dict[str, PieceModel] = {}


def model(path: str) -> PieceModel:
    """The model of this worker process for a file, kept between tasks."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encoded(text: Column, path: str, batch: int = 64) -> Column:
    """Piece ids of a text column, four bytes each (null: none)."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = list(texts)
        return pd.Series([ids for k in range(0, len(own), batch) for ids in model(path).encode(own[k:k + batch])], dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The texts of a column of piece ids."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(model(path).decode)

    return decode(ids)


def pieces_of(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids_crc32`` and whether the ids read back as the text (``restored``).

    A text that holds the mark itself reads back with a space in its place.
    """
    ids = docs.select("doc_id", "text", encoded(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                      (decoded(F.col("ids"), path) == F.coalesce("text", F.lit(""))).alias("restored"))


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents of a store and read them back."""
    return pieces_of(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
