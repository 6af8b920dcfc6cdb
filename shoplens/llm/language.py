"""Language identification with bit-sliced Bloom filters of n-grams.

Each slot of the filter holds one bit for each language.  An n-gram sets its
language's bit in several slots; the bits that all its slots share are the
languages that contain it.  A text's n-grams are counted for each language, less
the share that the filter would return by chance, and the highest count wins; of
equal ones, the first language in order.  A text of which the filter knows no n-gram,
such as single letters, gets the language learned from most n-grams, with score 0.
Null texts and texts without a letter have no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import corpus_table
from shoplens.llm.words import mix, pieces, text_bytes

#: An n-gram belongs to a language if at least one in so many of its n-grams is
#: that one, so a language has no more than that many.
ONE_IN = 50_000
PROBES = 4
SLOTS_PER_GRAM = 16
UNKNOWN = "und"
GRAM_BYTES = 4

#: Letters are folded; all other ASCII characters separate words alike.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 0x20
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, and the text of each.  They cover
    GRAM_BYTES bytes of UTF-8, with a separator before and after each text; those with
    more than one separator are left out."""
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(texts.cast(pa.string()), ""), " ", ""))
    n = len(data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    folded = _FOLD[data]
    gap = np.concatenate([[0], np.cumsum(folded == 0x20)])
    code = np.zeros(n, np.uint32)
    for i in range(GRAM_BYTES):
        code = (code << np.uint32(8)) | folded[i : i + n]
    inside = gap[GRAM_BYTES:] - gap[:-GRAM_BYTES] <= 1
    for cut in offsets[1:-1]:
        inside[max(0, cut - GRAM_BYTES + 1) : cut] = False
    at = np.flatnonzero(inside)
    return code[at], np.searchsorted(offsets, at, side="right") - 1


def _slots(codes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    for i in range(PROBES):
        yield (mix(codes.astype(np.uint64) + np.uint64((i + 1) << 40)) & np.uint64(slots - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``bits[w]`` holds languages 64 w to 64 w + 63; ``chance`` is how often
    the filter returns each language for an n-gram that it doesn't hold, and
    ``usual`` the place of the language with most n-grams."""

    languages: list[str]
    bits: np.ndarray
    chance: np.ndarray
    usual: int = 0

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; UNKNOWN and 0 without a
        letter.  The score is the share of n-grams in the language, corrected."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        code, text = grams(texts)
        total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        shares = []
        masks = self.bits[:, next(_slots(code, self.bits.shape[1]))]
        for slot in _slots(code, self.bits.shape[1]):
            masks = masks & self.bits[:, slot]
        for i, chance in enumerate(self.chance):
            held = (masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            share = np.bincount(text, held, minlength=len(texts)) / total
            shares.append((share - chance) / (1 - chance))
        known = np.bincount(text, masks.any(axis=0), minlength=len(texts)) > 0
        best = np.where(known, np.argmax(shares, axis=0), self.usual)
        score = np.where(known, np.clip(np.max(shares, axis=0), 0, 1), 0.0)
        return (
            [self.languages[b] if x else UNKNOWN for b, x in zip(best, lettered)],
            np.where(lettered, score, 0.0),
        )


def fit_languages(documents: DataFrame) -> LanguageFilter:
    """Learn from all rows with ``text`` and ``lang``; rows with a null are ignored."""
    rows = documents.where("text is not null and lang is not null").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            langs = b.column("lang").dictionary_encode()
            number = langs.indices.to_numpy()
            code, text = grams(b.column("text"))
            both, n = np.unique((number[text].astype(np.uint64) << np.uint64(32)) | code, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array((both >> np.uint64(32)).astype(np.int64))),
                    pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64)),
                ],
                names=["lang", "gram", "n"],
            )

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Of each language, one packed row of at most ONE_IN n-grams comes back.
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(total), "lang").where(F.col("n") * ONE_IN >= F.col("total"))
    found = common.groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.max("total").alias("total")).orderBy("lang").collect()
    held = [np.array(r["grams"], np.uint32) for r in found]
    slots = 1 << max(10, (SLOTS_PER_GRAM * max(map(len, held), default=1) - 1).bit_length())
    bits = np.zeros((-(-len(found) // 64) or 1, slots), np.uint64)
    for i, codes in enumerate(held):
        for slot in _slots(codes, slots):
            bits[i // 64, slot] |= np.uint64(1 << (i % 64))
    filled = [((bits[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(found))]
    usual = int(np.argmax([r["total"] for r in found])) if found else 0
    return LanguageFilter([r["lang"] for r in found], bits, np.array(filled) ** PROBES, usual)


def predict_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each document, from its text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            found, score = shared.value.predict(b.column("text"))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled
    ones; ``held_out`` marks the other fifth."""
    documents = corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(documents.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
