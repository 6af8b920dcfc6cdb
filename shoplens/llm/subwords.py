"""Encode texts with a SentencePiece vocabulary of merge type, and decode them.

A text starts as single characters.  An agenda holds the pairs of neighbours that
form a piece of the vocabulary; the pair with the best score merges first, of equal
ones the leftmost, until none is left.  Where no piece holds two neighbouring
characters together nothing ever merges across, so texts are cut there, and each
distinct part is merged once in an Arrow batch.  The sentencepiece library then
encodes the same parts and decodes the texts, and a difference is an error.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.known import KnownIds
from shoplens.llm.storage import corpus_table
from shoplens.llm.words import Words, pieces, text_bytes

#: Parts of up to so many characters are merged side by side in one array.
SHORT_PART = 48
#: Parts that a Python process remembers from batch to batch, at about 40 bytes each.
KNOWN_PARTS = 1_500_000
_NEVER = np.iinfo(np.int32).max
_SPACE = "▁"  # stands for a blank in the vocabulary


def _one_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _one_byte)


class MergeVocabulary:
    """The pieces of a model and the merges that lead to them.

    A symbol is a piece's id or, for a character that is no piece, the number of
    pieces plus its code point.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.size = self.library.get_piece_size()
        ids = range(self.size)
        if any(self.library.is_unused(i) for i in ids):
            raise ValueError("vocabularies with unused pieces are not supported")
        in_bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in ids if self.library.is_byte(i)}
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        text = {i: self.library.id_to_piece(i).replace(_SPACE, " ") for i in ids if i not in special and not self.library.is_byte(i)}
        spelled = {i: t.encode() for i, t in text.items()} | {i: bytes([b]) for b, i in in_bytes.items()}
        self._spelled = pa.array([spelled.get(i, b"") for i in ids], pa.binary())
        self._id_of_byte = np.array([in_bytes.get(b, self.library.unk_id()) for b in range(256)])
        self._byte_fallback = bool(in_bytes)

        characters = {t: i for i, t in text.items() if len(t) == 1}
        self._points = np.array(sorted(map(ord, characters)), np.int64)
        self._symbols = np.array([characters[chr(c)] for c in self._points])
        of_text = {t: i for i, t in text.items()}
        symbol = lambda t: of_text.get(t, self.size + ord(t) if len(t) == 1 else None)
        pairs = {}
        for i, t in text.items():
            for cut in range(1, len(t)):
                left, right = symbol(t[:cut]), symbol(t[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self._pairs = pd.Index(np.array(list(pairs), np.int64))
        self._merged = np.array([*pairs.values(), -1], np.int64)
        # Rank 0 is the best score; pairs of equal score have equal ranks.
        scores = [-self.library.get_score(i) for i in pairs.values()]
        self._rank = np.append(np.unique(scores, return_inverse=True)[1], _NEVER).astype(np.int32)

        #: Whether some piece holds these two bytes side by side, or both may
        #: belong to one character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for t in text.values():
            raw = np.frombuffer(t.encode(), np.uint8)
            self._joined[raw[:-1], raw[1:]] = True
        self._joined = self._joined.ravel()
        used = set("".join(text.values()))
        self._divider = next(c for c in map(chr, range(1, 128)) if c not in used)
        self._forget()

    def _forget(self) -> None:
        """Start with no known parts."""
        self._known = KnownIds(KNOWN_PARTS, np.int32)

    def parts(self, texts: pa.Array) -> Words:
        """The parts of all texts, which hold a blank before each text that isn't empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), _SPACE, " ")
        data, offsets = text_bytes(pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, ""))
        opens = np.ones(len(data), bool)
        opens[1:] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(opens)
        return Words(data, offsets, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets))

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the merges; -1, the last entry, if nowhere."""
        return self._pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def _merge_short(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row by its own agenda; -1 fills a row's end."""
        out = np.full_like(symbols, -1)
        row = np.arange(len(symbols))
        rank = self._rank[self._look_up(symbols[:, :-1], symbols[:, 1:])]
        places = np.arange(symbols.shape[1])
        while len(row):
            best = rank.argmin(axis=1)
            live = rank[np.arange(len(row)), best] < _NEVER
            out[row[~live], : symbols.shape[1]] = symbols[~live]
            row, symbols, rank, best = row[live], symbols[live], rank[live], best[live]
            if not len(row):
                break
            at = np.arange(len(row))
            symbols[at, best] = self._merged[self._look_up(symbols[at, best], symbols[at, best + 1])]
            # Close the gap at the pair's right half, then rank the new symbol's pairs.
            keep = places[: symbols.shape[1]] != best[:, None] + 1
            symbols = symbols[keep].reshape(len(row), -1)
            rank = rank[keep[:, 1:]].reshape(len(row), -1)
            if not rank.shape[1]:
                out[row, :1] = symbols
                break
            left = best > 0
            rank[at[left], best[left] - 1] = self._rank[self._look_up(symbols[at[left], best[left] - 1], symbols[at[left], best[left]])]
            right = best < rank.shape[1]
            rank[at[right], best[right]] = self._rank[self._look_up(symbols[at[right], best[right]], symbols[at[right], best[right] + 1])]
        return out

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long part; a heap is its agenda."""
        held = symbols.tolist()
        before, after = list(range(-1, len(held) - 1)), [*range(1, len(held)), -1]
        first = self._look_up(symbols[:-1], symbols[1:])
        agenda = [(int(self._rank[k]), i, held[i], held[i + 1], int(self._merged[k])) for i, k in enumerate(first) if k >= 0]
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right, piece = heapq.heappop(agenda)
            j = after[i]
            if held[i] != left or j < 0 or held[j] != right:
                continue  # one of the two has merged meanwhile
            held[i], held[j], after[i] = piece, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (k := self._look_up(np.array([held[a]]), np.array([held[b]]))[0]) >= 0:
                    heapq.heappush(agenda, (int(self._rank[k]), a, held[a], held[b], int(self._merged[k])))
        return np.array([x for x in held if x >= 0], np.int64)

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, one after the other, and how many each has."""
        points = np.frombuffer(b"".join(parts).decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        length = np.array([len(p.decode()) for p in parts])
        at = np.minimum(np.searchsorted(self._points, points), len(self._points) - 1)
        symbols = np.where(self._points[at] == points, self._symbols[at], self.size + points)
        begin = np.cumsum(length) - length
        found, owner, place = [], [], []
        # Parts of about the same length share an array.
        edges = [*(n for n in (0, 1, 6, 10, 16, 28) if n < SHORT_PART), SHORT_PART]
        for low, high in zip(edges, edges[1:]):
            some = np.flatnonzero((length > low) & (length <= high))
            if len(some):
                column = np.arange(high)
                inside = column < length[some][:, None]
                grid = np.where(inside, symbols[np.minimum(begin[some][:, None] + column, len(symbols) - 1)], -1)
                grid = self._merge_short(grid) if high > 1 else grid
                r, c = np.nonzero(grid >= 0)
                found.append(grid[r, c]), owner.append(some[r]), place.append(c)
        for i in np.flatnonzero(length > SHORT_PART):
            merged = self._merge_long(symbols[begin[i] : begin[i] + length[i]])
            found.append(merged), owner.append(np.full(len(merged), i)), place.append(np.arange(len(merged)))
        ids, owner, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found, owner, place))
        order = np.lexsort((place, owner))
        return self._fall_back(ids[order], owner[order], len(parts))

    def _fall_back(self, ids: np.ndarray, owner: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        unknown = np.flatnonzero(ids >= self.size)
        raw = [chr(c - self.size).encode() for c in ids[unknown].tolist()]
        if raw and not self._byte_fallback:
            raise ValueError("a character is not in the vocabulary, which has no pieces for bytes either")
        times = np.ones(len(ids), np.int64)
        times[unknown] = [len(r) for r in raw]
        out = np.repeat(ids, times)
        out[np.repeat(ids >= self.size, times)] = self._id_of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.bincount(np.repeat(owner, times), minlength=parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin; null and empty texts have none."""
        parts = self.parts(texts)
        distinct, one, which = np.unique(parts.hashes(), return_index=True, return_inverse=True)
        new = self._known.unknown(distinct)
        if new.any():
            cut = [parts.data[a:b].tobytes() for a, b in zip(parts.start[one[new]], parts.end[one[new]])]
            ids, size = self._encode_parts(cut)
            self._compare_parts(cut, ids, size)
            self._known.add(distinct[new], ids, size)
        ids, first = self._known.ids(distinct, which)
        return ids, first[parts.first]

    def _compare_parts(self, parts: list[bytes], ids: np.ndarray, size: np.ndarray) -> None:
        """The library encodes all parts in one text, divided by a character that never merges."""
        divider = self._divider.encode()
        theirs = self.library.encode((divider + divider.join(parts)).decode(), num_threads=1)
        ours = np.insert(ids, np.cumsum(size) - size, self._id_of_byte[divider[0]])
        if parts and not np.array_equal(theirs[1:], ours):
            raise ValueError("these ids differ from the sentencepiece library's")

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts that begin at ``first`` (and end at its last entry)."""
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), self._spelled.take(pa.array(ids)))
        joined = pc.binary_join(lists, b"").to_pylist()
        texts = [t.removeprefix(b" ").decode(errors="replace-each-byte") for t in joined]
        if texts != self.library.decode([x.tolist() for x in np.split(ids, first[1:-1])][: len(texts)]):
            raise ValueError("these texts differ from the sentencepiece library's")
        return texts


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> MergeVocabulary:
    """The process's vocabulary, which keeps its parts from task to task."""
    return MergeVocabulary(model)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that the ids stand for.

    ``model`` is the path of a SentencePiece model on the driver.  Null and empty
    texts have no ids and decode to an empty text.  Every row of ``documents``
    gives one row, and its other columns are left out.
    """
    content = Path(model).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(content)
        for b in pieces(batches):
            ids, first = vocabulary.encode(b.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            decoded = pa.array(vocabulary.decode(ids, first), pa.string())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), lists, decoded], names=["doc_id", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def default_model() -> str:
    """The merge vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids every document has, and digests of the ids and of what they decode to."""
    encoded = encode_documents(corpus_table(spark, tables_dir, "documents"), default_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
