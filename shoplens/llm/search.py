"""Ranked search for the documents that share the most telling terms with an item.

Each document has a sketch: its terms are hashed to COORDINATES places, and each place
keeps the highest frequency among its terms.  A term's impact on a score grows with its
frequency, so what a sketch says of an item's terms is never below the document's
score, and exceeds it only where terms share a place.  A search looks up many items
at once, scores the texts with the highest bounds, and takes the score that the last
wanted place reached as its threshold: only texts whose bound reaches it can still
rank, and they are scored exactly too.

A term is a run of ASCII letters, digits and non-ASCII characters; A to Z are folded.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import corpus_table, saved
from shoplens.llm.words import pieces, signed, split_words

RESULTS = 50
COORDINATE_BITS = 20
COORDINATES = 1 << COORDINATE_BITS
#: The highest frequency that a sketch tells apart; it stands for all above it as well.
MOST_FREQUENT = (1 << 32 - COORDINATE_BITS) - 1
#: Terms of items that are searched for at once and held by every task.
BLOCK_TERMS = 1_000_000
#: Up to so many pairs of item and candidate are sent to every task; beyond that the
#: texts are joined to them in a shuffle.
BROADCAST_PAIRS = 200_000
#: What an impact approaches as the frequency grows.
_FULL_IMPACT = 1_000_000

_GAPS = np.zeros(256, bool)
_GAPS[:128] = [not chr(c).isalnum() for c in range(128)]

_SCORED = "item int, doc_id long, text_key long, score long"


def frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and frequency of each distinct term of each text, and how many
    terms each text has with repeats.  Sorted by text and hash."""
    words = split_words(texts, _GAPS)
    hashes, text = words.hashes(lower=True), words.text_of_word()
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text))), words.counts


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_terms`` and ``sketch`` of every document."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            text, hashes, often, n = frequencies(b.column("text"))
            # The hash's upper bits are the place, so places are in order already.
            place = hashes >> np.uint64(64 - COORDINATE_BITS)
            new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[: len(text)])
            most = np.maximum.reduceat(often, new) if len(new) else often
            sketch = (place[new] << np.uint64(32 - COORDINATE_BITS)) | np.minimum(most, MOST_FREQUENT).astype(np.uint64)
            ends = np.searchsorted(text[new], np.arange(b.num_rows + 1)).astype(np.int32) * 4
            packed = pa.Array.from_buffers(pa.binary(), b.num_rows, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(sketch.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), pa.array(n, pa.int64()), packed], names=["doc_id", "text_key", "n_terms", "sketch"]
            )

    return _keyed(documents).mapInArrow(fold, "doc_id long, text_key long, n_terms long, sketch binary")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


@dataclass(frozen=True)
class Postings:
    """Which items a key counts for, and by how much.  ``first[i]`` to ``first[i + 1]``
    are the entries of key i; keys are sorted."""

    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    items: int

    @classmethod
    def of(cls, keys: np.ndarray, item: np.ndarray, weight: np.ndarray, items: int) -> Postings:
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        return cls(distinct, np.append(first, len(keys)), item[order], weight[order], items)

    def totals(self, text: np.ndarray, keys: np.ndarray, impact: np.ndarray, texts: int) -> np.ndarray:
        """The sum of weight times impact for each text and item."""
        at = np.searchsorted(self.keys, keys)
        hit = np.append(self.keys, 0)[at] == keys
        hit &= at < len(self.keys)
        text, at, impact = text[hit], at[hit], impact[hit]
        times = self.first[at + 1] - self.first[at]
        end = np.cumsum(times)
        entry = np.arange(end[-1] if len(end) else 0) + np.repeat(self.first[at] - end + times, times)
        # Sums stay below 2**53, where doubles are exact.
        place = np.repeat(text * self.items, times) + self.item[entry]
        total = np.bincount(place, np.repeat(impact, times) * self.weight[entry], minlength=texts * self.items)
        return total.astype(np.int64).reshape(texts, self.items)


@dataclass(frozen=True)
class Corpus:
    """Documents that have a term, and all their terms with repeats."""

    documents: int
    terms: int

    def impacts(self, often: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much a term that occurs so often counts in a text of such length."""
        stretch = 50 + 50 * length * self.documents // max(self.terms, 1)
        return 1_000_000_000 * often // (1000 * often + 20 * stretch)

    def weight(self, holders: int) -> int:
        """How much a term counts that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def _item_terms(items: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            text, hashes, _, _ = frequencies(b.column("text"))
            yield pa.RecordBatch.from_arrays([b.column("item_id").take(pa.array(text)), pa.array(signed(hashes))], names=["item_id", "term"])

    rows = items.select(F.col("item_id").cast("long"), "text")
    return saved(rows.mapInArrow(split, "item_id long, term long").distinct(), "item-terms")


def _holders(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms, which are sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for b in pieces(batches):
            _, hashes, _, _ = frequencies(b.column("text"))
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            total += np.bincount(at[terms[at] == hashes], minlength=len(terms))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms), np.int64)
    for r in rows.collect():
        out[r["term"]] = r["n"]
    return out


def _scored_rows(b: pa.RecordBatch, row: np.ndarray, item: np.ndarray, score: np.ndarray) -> pa.Table:
    taken = b.select(["doc_id", "text_key"]).take(pa.array(row, pa.int64()))
    return pa.table([pa.array(item, pa.int32()), *taken.columns, pa.array(score, pa.int64())], names=["item", "doc_id", "text_key", "score"])


def _best(rows: pa.Table, k: int) -> pa.Table:
    """The k rows of each item with the highest score, then the smallest doc_id."""
    item, score = rows.column("item").to_numpy(), rows.column("score").to_numpy()
    doc = rows.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
    order = np.lexsort((doc, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return rows.take(pa.array(order[rank < k]))


def _bounds(sketches: DataFrame, corpus: Corpus, postings: Postings, least: np.ndarray, k: int | None = None) -> DataFrame:
    """Upper bounds of the scores of documents for items, where they reach the item's
    ``least``; with ``k``, only the k best of each task."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, floor = None, least.copy()
        for b in pieces(batches, "sketch"):
            packed = b.column("sketch").to_pylist()
            sketch = np.frombuffer(b"".join(packed), "<u4")
            text = np.repeat(np.arange(b.num_rows), [len(x) // 4 for x in packed])
            often = (sketch & np.uint32(MOST_FREQUENT)).astype(np.int64)
            impact = corpus.impacts(often, b.column("n_terms").to_numpy()[text])
            impact[often == MOST_FREQUENT] = _FULL_IMPACT
            bound = postings.totals(text, (sketch >> np.uint32(32 - COORDINATE_BITS)).astype(np.uint64), impact, b.num_rows)
            row, item = np.nonzero(bound >= floor)
            found = _scored_rows(b, row, item, bound[row, item])
            if k is None:
                yield from found.to_batches()
            elif len(found):
                best = _best(found if best is None else pa.concat_tables([best, found]), k)
                n = np.bincount(best.column("item"), minlength=len(floor))
                floor[n == k] = best.column("score").to_numpy()[np.cumsum(n)[n == k] - 1]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return sketches.mapInArrow(look_up, _SCORED)


def _rank(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "text_key")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _score(documents: DataFrame, candidates: DataFrame, corpus: Corpus, postings: Postings) -> DataFrame:
    """Exact scores of the candidates: documents, each for some items."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            text, hashes, often, n = frequencies(b.column("text"))
            total = postings.totals(text, hashes, corpus.impacts(often, n[text]), b.num_rows)
            row, item = pc.list_parent_indices(b.column("items")).to_numpy(), b.column("items").flatten().to_numpy()
            yield from _scored_rows(b, row, item, total[row, item]).to_batches()

    candidates = saved(candidates, "candidates")
    wanted = candidates.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set("item").alias("items"))
    if candidates.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    found = _keyed(documents).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    return found.select("doc_id", "text_key", "text", "items").mapInArrow(score, _SCORED).where("score > 0")


def search(documents: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The k documents with the highest scores above 0 for each item, by its text.

    Returns item_id, rank (from 1), doc_id and score.  Equal scores rank by doc_id, null
    first.  Every row of ``documents`` ranks for itself, copies too.  Rows of ``items``
    that share an item_id are one item; one without terms has no results.
    """
    sketches = saved(sketch_documents(documents), "sketches")
    corpus = Corpus(*sketches.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first())
    terms = _item_terms(items)
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    of_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(documents, sketches, corpus, terms.where(of_block == i), k) for i in range(blocks)]
    return reduce(DataFrame.union, found)


def _search_block(documents: DataFrame, sketches: DataFrame, corpus: Corpus, terms: DataFrame, k: int) -> DataFrame:
    wanted = terms.toArrow()
    ids = wanted.column("item_id").unique().to_pylist()
    number = {i: n for n, i in enumerate(ids)}
    item = np.array([number[i] for i in wanted.column("item_id").to_pylist()], np.int64)
    hashes = wanted.column("term").to_numpy().view(np.uint64)
    distinct, which = np.unique(hashes, return_inverse=True)
    if not len(distinct) or not corpus.terms:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    holders = _holders(documents, distinct)[which]
    hashes, item = hashes[holders > 0], item[holders > 0]
    weight = np.array([corpus.weight(n) for n in holders[holders > 0].tolist()], np.int64)
    exact = Postings.of(hashes, item, weight, len(ids))
    hashed = Postings.of(hashes >> np.uint64(64 - COORDINATE_BITS), item, weight, len(ids))

    first = _rank(_bounds(sketches, corpus, hashed, np.ones(len(ids), np.int64), k), k)
    scored = _rank(_score(documents, first, corpus, exact), k)
    least = np.ones(len(ids), np.int64)
    for r in scored.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") == k).collect():
        least[r["item"]] = r["score"]
    ranked = _rank(_score(documents, _bounds(sketches, corpus, hashed, least), corpus, exact), k)
    names = documents.sparkSession.createDataFrame([(n, i) for i, n in number.items()], "item int, item_id long")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def nearest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return search(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
