"""Pack tokenized documents into sequences of fixed length by vector best-fit.

A sequence has three capacities: tokens, pieces of documents, and attention
cost (the sum of squared piece lengths, as pieces don't attend to each other).
Pieces are placed longest first, each where all three still suffice and the
weighted norm of what then remains is smallest; if it fits nowhere, it opens a
sequence.  Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.known import KnownIds
from shoplens.llm.storage import corpus_table, saved
from shoplens.llm.words import pieces, split_words

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Weights of the capacities' remainders: tokens count, the others break ties.
WEIGHTS = (1.0, 1e-6, 1e-6)
#: Pieces packed together.  A task leaves one sequence part-filled at most, as a
#: rule, so more tasks cost next to nothing.
TASK_PIECES = 50_000
#: Words whose ids a Python process remembers, at about 30 bytes each.
CACHED_WORDS = 1_500_000

PIECE = "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, found word by word.

    For tokenizers that never join characters across white space: each distinct
    word is then encoded once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._known = KnownIds(CACHED_WORDS, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin; a null text has none."""
        words = split_words(texts)
        distinct, one, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = self._known.unknown(distinct)
        if new.any():
            cut = zip(words.start[one[new]].tolist(), words.end[one[new]].tolist())
            data = words.data.tobytes()
            self._known.add(distinct[new], *self._encode([data[a:b].decode() for a, b in cut]))
        ids, first = self._known.ids(distinct, which)
        return ids, first[words.first]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer, which keeps its words from task to task."""
    return WordTokenizer(definition)


def tokenized_pieces(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents: each document's ids and END_ID, cut only
    where they exceed SEQUENCE_TOKENS.

    ``tokenizer`` is the path of the tokenizer's file on the driver.  Returns
    doc_id, text_key (hash of the text), piece, start, length, ids_crc32, and
    ``ids`` if asked for.
    """
    definition = Path(tokenizer).read_text()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(definition)
        for b in pieces(batches):
            ids, first = encoder.ids(b.column("text"))
            rows, found = [], []
            for i in range(b.num_rows):
                own = np.append(ids[first[i] : first[i + 1]], np.uint32(END_ID)).astype("<u4")
                for k, start in enumerate(range(0, len(own), SEQUENCE_TOKENS)):
                    part = own[start : start + SEQUENCE_TOKENS]
                    rows.append((i, k, start, len(part), zlib.crc32(part.tobytes())))
                    found.append(part.astype(np.int32))
            row, k, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
            columns = [b.column("doc_id").take(pa.array(row)), b.column("text_key").take(pa.array(row))]
            columns += [pa.array(k.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            names = ["doc_id", "text_key", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                offsets = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(cut, PIECE + ", ids array<int>" * with_ids)


class Sequences:
    """Open sequences, and the choice among them."""

    def __init__(self, tokens: int, documents: int, attention: int):
        self.full = np.array([tokens, documents, attention], np.float64)
        self.left = np.zeros((3, 1024))
        self.number = np.zeros(1024, np.int64)
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Where a piece of so many tokens goes: sequence and offset."""
        needs = np.array([length, 1, length * length], np.float64)
        rest = self.left[:, : self.open] - needs[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            norm = np.array(WEIGHTS) @ (rest[:, fits] / self.full[:, None]) ** 2
            at = int(fits[np.argmin(norm)])
        else:
            if self.open == len(self.number):
                self.left = np.concatenate([self.left, np.zeros_like(self.left)], axis=1)
                self.number = np.concatenate([self.number, np.zeros_like(self.number)])
            at = self.open
            self.left[:, at], self.number[at] = self.full, self.opened
            self.open, self.opened = self.open + 1, self.opened + 1
        number, offset = int(self.number[at]), int(self.full[0] - self.left[0, at])
        self.left[:, at] -= needs
        if self.left[:, at].min() < 1:
            self.open -= 1  # nothing more fits; the last one takes its place
            self.left[:, at], self.number[at] = self.left[:, self.open], self.number[self.open]
        return number, offset


def pack_pieces(parts: DataFrame, most_documents: int = SEQUENCE_TOKENS, most_attention: int = SEQUENCE_TOKENS**2) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``.

    A piece that alone exceeds ``most_attention`` gets a sequence of its own.
    Sequence numbers are unique, not consecutive.
    """
    spark_tasks = max(1, -(-parts.count() // TASK_PIECES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(SEQUENCE_TOKENS, most_documents, most_attention)
        base = TaskContext.get().partitionId() << 33
        for b in batches:
            at = [sequences.place(n) for n in b.column("length").to_pylist()]
            number, offset = zip(*at) if at else ((), ())
            added = [pa.array([base + n for n in number], pa.int64()), pa.array(offset, pa.int64())]
            yield pa.RecordBatch.from_arrays([*b.columns, *added], names=[*b.schema.names, "sequence_id", "offset"])

    mixed = parts.repartition(spark_tasks, F.xxhash64("doc_id", "text_key", "piece"))
    ordered = mixed.sortWithinPartitions(F.desc("length"), "doc_id", "text_key", "piece")
    schema = ", ".join(f"{n} {t}" for n, t in parts.dtypes)
    return ordered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack all documents; see tokenized_pieces and pack_pieces."""
    return pack_pieces(saved(tokenized_pieces(documents, tokenizer, with_ids), "pieces")).drop("text_key")


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), default_tokenizer())
