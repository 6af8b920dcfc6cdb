"""Words, word hashes and window hashes of many texts at once, in numpy.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D)
in the UTF-8 text.  A null text has no words.  All functions take whole texts;
``pieces`` only groups rows, so that one group's arrays stay small, and never
cuts a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; one longer text is handled alone.
PIECE_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Random values of the 256 bytes, the same in every process.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240401)).integers(0, 2**64, 256, np.uint64)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
#: Odd multipliers of the polynomial hashes; both are 3 modulo 8, so that
#: differences of their powers keep few trailing zero bits.
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers_cached(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for b in (base, pow(base, -1, 2**64)):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of base and of its inverse modulo 2**64."""
    size = 1 << max(16, (n - 1).bit_length())
    if size > 1 << 23:
        return _powers_cached.__wrapped__(base, size)
    return _powers_cached(base, size)


def _range_hashes(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each range [start, end) of values, whatever its place."""
    power, inverse = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts, one after the other.

    ``first[i]`` to ``first[i + 1]`` are the words of text i; ``start`` and
    ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A to Z."""
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        return _range_hashes(values, _BYTE_BASE, self.start, self.end)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``size`` words within one text."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(n) + size <= last[:n])
        return at, _range_hashes(hashes, _WORD_BASE, at, at + size)


@dataclass
class Lines:
    """Lines with a word, of several texts: bytes ``start`` to ``end`` of the
    data, without the line break.  ``text`` is the text's place and ``number``
    the line's place among all lines of its text, both from 0."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    number: np.ndarray
    hashes: np.ndarray


def split_lines(words: Words) -> Lines:
    """Split the texts of ``words`` at line feeds; two lines are equal when
    their bytes are."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))[: len(start)]
    end = end - ((data[end - 1] == 10) & (end > start))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(offsets, start, side="right") - 1
    number = np.searchsorted(breaks, start) - np.searchsorted(breaks, offsets[text])
    return Lines(start, end, text, number, _range_hashes(_BYTE_VALUES[data], _BYTE_BASE, start, end))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """Find the words of all texts; ``gaps`` tells for each byte whether it parts words."""
    data, offsets = text_bytes(texts)
    inside = ~gaps[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    # A text's first byte also opens a word, and its last byte closes one.
    full = offsets[1:] > offsets[:-1]
    begin, last = offsets[:-1][full], offsets[1:][full] - 1
    opens[begin] = inside[begin]
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into groups of about PIECE_BYTES of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)


def run_ids(x: np.ndarray) -> np.ndarray:
    """Number the runs of equal neighbours, from 0."""
    return np.concatenate([[0], np.cumsum(x[1:] != x[:-1])]) if len(x) else np.zeros(0, np.int64)
