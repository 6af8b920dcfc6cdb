"""Remembering the ids of words from batch to batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoplens.llm import packing


def test_common_words_are_encoded_once_however_many_rare_ones_pass(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 300)
    with open(packing.default_tokenizer()) as file:
        tokenizer = packing.WordTokenizer(file.read())
    encoded = []
    encode = tokenizer._encode
    monkeypatch.setattr(tokenizer, "_encode", lambda words: encoded.extend(words) or encode(words))
    common = [f"common{i}'s" for i in range(40)]
    texts = [" ".join([*common, *(f"rare{batch}x{i}" for i in range(50)), "<|endoftext|>", "Ä̈,"]) for batch in range(40)]
    for text in texts:
        ids, first = tokenizer.ids(pa.array([None, text, ""]))
        assert first.tolist() == [0, 0, len(ids), len(ids)]
        assert ids.tolist() == tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
    assert all(encoded.count(word) == 1 for word in common)
    assert len(tokenizer._known) < 600 and ids.dtype == np.uint32
