"""Ranked search against scores of all documents in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from shoplens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def expected(documents, items, k):
    held = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    out = []
    for item, words in wanted.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(length, 1)
            part = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            scores.append((-sum(part(t) for t in words if c[t]), i is not None, i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(best, 1)]
    return sorted(out, key=repr)


def found(spark, documents, items, k):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    rows = search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted((tuple(r) for r in rows.collect()), key=repr)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    word = lambda: f"t{int(draw.paretovariate(0.6))}é" if draw.random() < 0.1 else f"T{int(draw.paretovariate(0.6)) % 5000}"
    texts = [(i, " ".join(word() for _ in range(draw.choice([3, 40, 400])))) for i in range(200)]
    passage = texts[3][1]
    texts += [(300 + i, f"{passage} tail{i % 2}") for i in range(20)] + [(300, f"{passage} tail0")] * 2
    return texts + [(400, None), (401, ""), (402, " .,-_"), (None, passage), (403, "many " * 5000), (404, "x-y'Z x"), (None, "x")]


def test_results_equal_full_scores(spark, texts):
    items = [(1, texts[3][1]), (2, "x Y z, many"), (3, None), (4, "nowhere"), (5, texts[8][1]), (5, "t1é"), (None, "tail0"), (6, "--")]
    assert found(spark, texts, items, 7) == expected(texts, items, 7)


def test_crowded_sketches_and_small_blocks_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(search, "COORDINATE_BITS", 5)
    monkeypatch.setattr(search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(search, "BROADCAST_PAIRS", 0)
    items = [(i, t) for i, t in texts[:6]]
    assert found(spark, texts, items, 5) == expected(texts, items, 5)


def test_nothing_to_search(spark):
    assert found(spark, [], [(1, "a")], 5) == found(spark, [(1, "a")], [], 5) == found(spark, [(1, None)], [(1, "a")], 5) == []
