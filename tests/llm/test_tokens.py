import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.tokens import WordEncoder, tokenizer_file

# Invented texts with awkward spacing, marks and control strings.
TEXTS = ["", "  ", "a   b", " a\n  b ", "x \n\n y", "it's  'll", "<|endoftext|> a <|endoftext|>b", "é é ́x",
         "ΑΣ ΑΣ. Σ", "\t\tq \r\n z", "a\x1c b", "a b c  ", "日本語 テスト🙂 🙂🙂", "a" * 3000, "Ab1 12,3 $$$ Å",
         "<|startoftext|>x <|startoftext|>", "Été, ÉCOLE! ß?\nÀb\nc", "\na\n", "a\n\n\nb\u00a0\nc\n d", "x.\n\ty it\n's", "e\n\u0301 İ, Ÿ;",
         "don't! x's' a'll. x_y_ (b) c>> d<, e<|endoftext|>. f|> ok.$$$\nOk!'", "Σας. ΣΑΣ, 中文, a\x1cb, e\u0301. ﬁ; ª' Ⅷ: ก็! a=\u0338"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name):
    path = tokenizer_file(name)
    plain, fast = Tokenizer.from_file(path), WordEncoder(path, max_words=8)
    for text in TEXTS * 2:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert fast.encode(None) == b""


def test_words_in_use_are_not_encoded_again(monkeypatch):
    fast, met = WordEncoder(tokenizer_file("byte_bpe_50k.json"), max_words=40), []
    new = fast._new
    monkeypatch.setattr(fast, "_new", lambda word: met.append(word) or new(word))
    for k in range(200):
        fast.encode(f"x common\nline{k} common")
    assert met.count(" common") == 1 and met.count(" x") == 0 and met.count("x") == 1
    assert len(fast.later) + len(fast.later.before) <= 44


def test_plain_words_need_no_pattern(monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    plain, fast = Tokenizer.from_file(path), WordEncoder(path)
    monkeypatch.setattr(fast, "findall", None)
    text = "Été, un mot.\nÀ plus! ÅNGSTRÖM straße"
    assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_letters_and_their_marks_need_no_pattern(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    plain, fast = Tokenizer.from_file(path), WordEncoder(path)
    monkeypatch.setattr(fast, "findall", None)
    text = "Été, un mot... À plus!? Слово; straße$$$ mot"
    assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert " mot" not in fast.pieces
