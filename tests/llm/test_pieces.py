import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.pieces import PieceModel, pieces_of
from fleetpulse.llm.tokens import tokenizer_file
from tests.llm.conftest import ODD

PATH = tokenizer_file("piece_bpe_32k.model")


def test_ids_equal_those_of_the_library():
    rng, library = random.Random(5), SentencePieceProcessor(model_file=PATH)
    parts = ["the", "ing", "un", "a", "aa", "tion", " ", "  ", "é", "🙂", "\n", "ß", "12", "東京", "ክ", "'s", "--", "er"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)] + ["a" * 500, "", "segmentation segments"]
    got = PieceModel(PATH, max_words=50).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == library.encode(texts)


def test_new_words_are_encoded_many_at_a_time():
    calls = []

    class Counted:
        def __init__(self, model):
            self.model = model

        def encode(self, words, **options):
            calls.append(len(words))
            return self.model.encode(words, **options)

    model = PieceModel(PATH)
    model.model = Counted(model.model)
    words = [f"word{k}" for k in range(1000)]
    model.encode([" ".join(words), " ".join(reversed(words)), " "])
    model.encode([" ".join(words)])
    assert sum(calls) == 1001 and len(calls) <= 2  # the words, and the spaces of the last text


def test_texts_read_back(spark, odd_documents):
    texts = ["", "  two  spaces ", "new\nline\ttab", "é🙂 ክ", "a" * 3000, " "]
    model = PieceModel(PATH, max_words=2)  # forgetting words changes nothing
    assert [model.decode(model.encode([t])[0]) for t in texts] == texts
    rows = pieces_of(odd_documents, PATH).collect()
    assert len(rows) == len(ODD) and all(r["restored"] for r in rows)
    assert {r["n_pieces"] for r in rows if r["doc_id"] in (2, 3)} == {0}
