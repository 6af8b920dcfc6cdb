"""Remove passages of three or more lines that an earlier document holds.

Each run of three consecutive lines is hashed; lines without a word are passed
over.  Of equal windows anywhere in the table, the first stays: that of the
smallest document id (null first), then of the smallest text hash, then the
topmost.  The lines under all others are removed, so overlapping windows take
out a whole repeated passage.  Texts of fewer than three lines stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import corpus_table, saved
from shoplens.llm.words import Words, pieces, signed, split_lines, split_words

WINDOW_LINES = 3


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each window, and the numbers of its first and last line."""
    for b in pieces(batches):
        lines = split_lines(split_words(b.column("text")))
        first = np.searchsorted(lines.text, np.arange(b.num_rows + 1))
        runs = Words(np.zeros(0, np.uint8), first, first, first, first)
        at, window = runs.windows(lines.hashes, WINDOW_LINES)
        row = pa.array(lines.text[at])
        yield pa.RecordBatch.from_arrays(
            [
                b.column("doc_id").take(row),
                b.column("text_key").take(row),
                pa.array(signed(window)),
                pa.array(lines.number[at].astype(np.int32)),
                pa.array(lines.number[at + WINDOW_LINES - 1].astype(np.int32)),
            ],
            names=["doc_id", "text_key", "window", "start", "stop"],
        )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``spans``: the [first,
    last] line numbers, from 0, of each repeated window; only documents that
    have any.  Rows with the same id and text count as one document.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    windows = saved(
        rows.mapInArrow(_windows, "doc_id long, text_key long, window long, start int, stop int"), "line-windows"
    )
    place = F.struct("doc_id", "text_key", "start")
    # Counted before the join, so a passage that fills the table is one row here.
    kept = windows.groupBy("window").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
    kept = kept.where("kept != last").select("window", "kept")
    later = windows.join(kept, "window").where(~place.eqNullSafe(F.col("kept")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _without(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    out = []
    for text, first, last in zip(texts, starts, stops):
        lines = text.split("\n") if text else []
        if first is None or not len(first):
            out.append((text, len(lines), 0))
            continue
        edge = np.zeros(len(lines) + 1, np.int64)
        np.add.at(edge, np.asarray(first), 1)
        np.add.at(edge, np.asarray(last) + 1, -1)
        stay = np.cumsum(edge[:-1]) == 0
        out.append(("\n".join(x for x, s in zip(lines, stay) if s), len(lines), int((~stay).sum())))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``row`` (all columns of ``documents``, unchanged) and ``result`` with the
    remaining ``text``, ``n_lines`` and ``n_removed``; a row for each document.
    A null text stays null and has no lines."""
    rows = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key")
    )
    spans = repeated_lines(documents).select(F.col("doc_id").alias("span_id"), "text_key", "spans")
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("key") == F.col("text_key"))
    without = F.pandas_udf(_without, "text string, n_lines long, n_removed long")
    return rows.join(spans, same, "left").select(
        "row", without("row.text", "spans.start", "spans.stop").alias("result")
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; those left
    without any text by that are dropped, all other columns are unchanged."""
    cleaned = remove_repeated_lines(documents).where(
        "result.n_removed = 0 or length(trim(result.text)) > 0"
    )
    return cleaned.select(
        *[F.col("result.text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its lines counted and its remaining text."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select("row.doc_id", "result.n_lines", "result.n_removed", "result.text")
