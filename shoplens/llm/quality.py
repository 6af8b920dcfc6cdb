"""Quality rules: boosted trees over document statistics, plus two fixed limits.

Every whole text is measured (see ``COUNTS``).  A document fails the fixed
limits with fewer than ``MIN_WORDS`` words, or with more than
``MAX_REPEAT_PERCENT`` % of its words in repeated eight-word windows.  The
others are judged by boosted trees fitted to labelled documents; the trees can
never prefer a text because it has more symbols, repeated lines or repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import boosting
from shoplens.llm.storage import corpus_table
from shoplens.llm.words import Words, pieces, split_lines, split_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Labelled documents the trees are fitted to, at most.
TRAINING_ROWS = 20_000
#: Documents below this probability of being good are rejected.
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The trees' inputs, and how each may move the score (see boosting.fit).
FEATURES = {
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 0,
    "chars_per_word": 0,
    "capital_share": 0,
    "mark_share": 0,
    "digit_share": 0,
    "words_per_line": 0,
}

SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"


def _set(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in chars]] = True
    return table


_SYMBOLS = _set("#*$%&|<>")
_CAPITALS = _set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _set("0123456789")
_MARKS = _set("!?\"'()[]{}/\\=+_~^@")
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80


def _distinct(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Distinct hashes of each text."""
    order = np.lexsort((hashes, text))
    t, h = text[order], hashes[order]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (h[1:] != h[:-1])
    return np.bincount(t[new], minlength=texts)


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words of each text inside a window that the same text holds twice."""
    at, window = words.windows(hashes, REPEAT_WINDOW)
    texts = len(words.first) - 1
    if not len(at):
        return np.zeros(texts, np.int64)
    # Different texts' equal windows must not meet.
    owner = words.text_of_word()
    window = window ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + REPEAT_WINDOW, -1)
    return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=texts)


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """COUNTS of each text, and its row of FEATURES.  A null text counts 0."""
    words = split_words(texts)
    n = len(words.first) - 1
    data, offsets = words.data, words.offsets
    hashes = words.hashes()

    def of_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[offsets[1:]] - total[offsets[:-1]]

    points = np.concatenate([[0], np.cumsum(_CODE_POINT[data], dtype=np.int64)])
    chars = points[words.end] - points[words.start]
    char_total = np.concatenate([[0], np.cumsum(chars)])
    found = split_lines(words)
    lines = np.bincount(found.text, minlength=n)

    n_words = words.counts
    counts = {
        "n_words": n_words,
        "word_chars": char_total[words.first[1:]] - char_total[words.first[:-1]],
        "n_symbols": of_text(_SYMBOLS[data]),
        "n_dup_lines": lines - _distinct(found.text, found.hashes, n),
        "n_repeat_words": _repeated_words(words, hashes),
    }
    per_word, per_char = np.maximum(n_words, 1), np.maximum(counts["word_chars"], 1)
    features = [
        counts["n_symbols"] / per_word,
        counts["n_dup_lines"] / np.maximum(lines, 1),
        counts["n_repeat_words"] / per_word,
        _distinct(words.text_of_word(), hashes, n) / per_word,
        counts["word_chars"] / per_word,
        of_text(_CAPITALS[data]) / per_char,
        of_text(_MARKS[data]) / per_char,
        of_text(_DIGITS[data]) / per_char,
        n_words / np.maximum(lines, 1),
    ]
    return counts, np.stack(features, axis=1)


def _verdicts(texts: pa.Array, model: boosting.BoostedTrees) -> pa.RecordBatch:
    counts, features = measure(texts)
    n = counts["n_words"]
    failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
    score = model.predict(features)
    return pa.RecordBatch.from_pydict(
        {c: pa.array(v, pa.int64()) for c, v in counts.items()}
        | {"base_failed": failed, "score": score, "kept": ~failed & (score >= KEEP_FROM)}
    )


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> boosting.BoostedTrees:
    """Trees fitted to at most TRAINING_ROWS labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good, 0: bad); rows with a
    null in either are ignored, and so are ids without a document.  The rows
    are those with the smallest hashes of their ids.  Without labels of both
    kinds, every document gets the same score.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select(F.col("doc_id").alias("_id"), "quality")
        .orderBy(F.xxhash64("_id"), "_id", "quality")
        .limit(TRAINING_ROWS)
    )
    # At most TRAINING_ROWS short rows, so the broadcast is bounded.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            x = measure(b.column("text"))[1]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("quality"), *map(pa.array, x.T)],
                names=["doc_id", "quality", *FEATURES],
            )

    schema = "doc_id long, quality int, " + ", ".join(f"{c} double" for c in FEATURES)
    rows = rows.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    sample = rows.mapInArrow(features, schema).toPandas().sort_values(["doc_id", "quality", *FEATURES])
    return boosting.fit(
        sample[list(FEATURES)].to_numpy(float), sample["quality"].to_numpy(float), list(FEATURES.values())
    )


def judge_documents(documents: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """``doc_id`` with counts, score and verdict, a row for each document.

    Null and empty texts have no words and fail; repeated rows are judged
    alike; other columns of ``documents`` are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            v = _verdicts(b.column("text"), model)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *v.columns], names=["doc_id", *v.schema.names])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(judge, f"doc_id long, {SCHEMA}")


def keep_good_documents(documents: DataFrame, model: boosting.BoostedTrees) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            yield b.filter(_verdicts(b.column("text"), model).column("kept"))

    return documents.mapInArrow(keep, documents.schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, by trees fitted to the labelled ones."""
    documents = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels")
    return judge_documents(documents, fit_quality_model(documents, labels))
