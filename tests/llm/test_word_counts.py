"""Counting words and encoding must not depend on how texts are cut for it."""

import re

import pyarrow as pa

from starlens.llm import tokens, words

TEXTS = [None, "", " ", "one", " two  words ", "a b　c d", "\t", "x\x1cy z\n", "", "é ü", "last "] * 3


def test_ids_do_not_depend_on_the_words_encoded_at_once(monkeypatch):
    texts = pa.array([t or "" for t in TEXTS])
    ids, counts = tokens.WordEncoder(tokens.default_tokenizer()).encode(texts)
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 2)
    again, counts_again = tokens.WordEncoder(tokens.default_tokenizer()).encode(texts)
    assert ids.tolist() == again.tolist() and counts.tolist() == counts_again.tolist()
