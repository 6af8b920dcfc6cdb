"""The subword encoder against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shoplens.llm import subwords

ODD_TEXTS = [
    None, "", " ", "   ", "a", " a ", "▁", "a▁b", "\n\n", "x" * 700, "ha" * 90, "  " * 40, "日本語のテキスト" * 20,
    "tab\tand\rreturn", "1234567890 3.14", "naïve café — “quoted”", "é", "\u0000\u0001", "🙂👩‍👩‍👧 ok", "<s> </s> <unk> <0x41>", "ΑΒΓ" * 30,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=subwords.default_model())


def test_ids_and_texts_equal_the_library(corpus, library):
    spark = corpus.sparkSession
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS, 1000)), "doc_id long, text string")
    rows = corpus.select("doc_id", "text").union(odd)
    texts = sorted((r.doc_id or -1, r.text or "") for r in rows.collect())
    got = sorted((r.doc_id or -1, r.decoded, r.ids) for r in subwords.encode_documents(rows, subwords.default_model()).collect())
    want = sorted((i, library.decode(library.encode(t)), library.encode(t)) for i, t in texts)
    assert got == want


def test_random_texts_and_long_parts_merge_alike(library, monkeypatch):
    vocabulary = subwords.MergeVocabulary(library.serialized_model_proto())
    draw = random.Random(1)
    texts = ["".join(draw.choices("thein  aors\nAé.▁中0", k=draw.randrange(80))) for _ in range(3000)]
    want = library.encode(texts)

    def found():
        ids, first = vocabulary.encode(pa.array(texts))
        return [x.tolist() for x in np.split(ids, first[1:-1])]

    assert found() == want
    vocabulary._forget()
    monkeypatch.setattr(subwords, "SHORT_PART", 1)  # all parts take the way of the long ones
    assert found() == want


def test_bytes_that_are_no_text_decode_like_the_library(library):
    vocabulary = subwords.MergeVocabulary(library.serialized_model_proto())
    ids = np.array([3 + b for b in b"\xe6\x97a\xff\xe6\x97\xa5"] + [272, 1, 272])
    assert vocabulary.decode(ids, np.array([0, len(ids)])) == [library.decode(ids.tolist())]
