"""Remove passages that an earlier document holds, found with suffix trees.

A passage is REPEAT_WORDS words or more.  The suffixes of all texts are split by
prefix into groups that fit in memory, and a suffix tree is built of each:

1. Of each run of neighbouring suffixes one is the sample, chosen by the hash of
   its first PREFIX_WORDS words, so that equal passages have equal samples.  Most
   samples' prefixes occur in one text only, and their suffixes are done with.
2. The others are grouped by their sample's first SHORT_PREFIX words.  Where more than
   GROUP_TEXTS texts meet, the prefix is lengthened to PREFIX_WORDS.  A group's suffix
   tree is built in memory.  Its internal nodes at a depth of REPEAT_WORDS or more are
   the repeats, and the deepest one that a suffix shares with an earlier document tells
   how far its longest, maximal repeat goes.
3. Where even such a prefix is crowded, it is lengthened to the full depth, where a
   group is a single node and its smallest id is a plain minimum.

Every text is read as words split at ASCII white space; letter case counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buckets import bucket_count, map_buckets, pack, packed_schema
from shoplens.llm.storage import corpus_table, saved
from shoplens.llm.words import PIECE_BYTES, Words, pieces, run_ids, signed, split_words

REPEAT_WORDS = 50
PREFIX_WORDS = 25
SHORT_PREFIX = 13
GROUP_TEXTS = 500
#: A document without an id comes after all others.
_NO_ID = (1 << 63) - 1


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) of each run of ``size`` values."""
    out, width = values, 1
    while 2 * width <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[: len(values) - size + 1], out[size - width :]) if width < size else out


def samples(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each suffix with REPEAT_WORDS words or more, and the
    prefix hash of its sample: the least of those that lie wholly within its
    first REPEAT_WORDS words."""
    start, _ = words.windows(hashes, REPEAT_WORDS)
    if not len(start):
        return start, np.zeros(0, np.uint64)
    at, prefix = words.windows(hashes, PREFIX_WORDS)
    dense = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    dense[at] = prefix
    return start, _sliding(dense, REPEAT_WORDS - PREFIX_WORDS + 1, np.minimum)[start]


def _suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of the suffix tree from left to right, and how many symbols each has
    in common with the one before: the depth of the node where the two part.

    Ranks by twice as many symbols come from pairs of ranks.  The last symbol must
    occur nowhere else.
    """
    n, levels = len(symbols), []
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        levels.append(rank)
        if rank.max() + 1 == n:
            break
        step = 1 << (len(levels) - 1)
        behind = np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))
        rank = np.unique(rank * (n + 1) + behind, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank)
    left, right, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for k in reversed(range(len(levels))):
        a, b = np.minimum(left + common, n - 1), np.minimum(right + common, n - 1)
        common += (levels[k][a] == levels[k][b]).astype(np.int64) << k
    return order, np.append(0, common)


def _deepest_shared(docs: list[int], common: list[int]) -> list[int]:
    """For each leaf, the depth of the deepest node that it shares with a leaf further
    left of a smaller document; 0 if that is above REPEAT_WORDS."""
    out, path = [], []
    for doc, depth in zip(docs, common):
        if depth < REPEAT_WORDS:
            path, depth = [], 0
        while path and path[-1][0] >= doc:
            depth = min(depth, path.pop()[1])
        out.append(depth if path else 0)
        path.append((doc, depth))
    return out


def longest_repeats(symbols: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How many symbols from each place on a smaller document holds as well; 0 if fewer
    than REPEAT_WORDS."""
    order, common = _suffix_order(symbols)
    after = np.append(common[1:], 0)
    deep = np.flatnonzero(np.maximum(common, after) >= REPEAT_WORDS)
    leaf = docs[order[deep]].tolist()
    left = _deepest_shared(leaf, common[deep].tolist())
    right = _deepest_shared(leaf[::-1], after[deep][::-1].tolist())[::-1]
    out = np.zeros(len(symbols), np.int64)
    out[order[deep]] = np.maximum(left, right)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in pieces(batches):
        split = [(x.as_buffer().to_pybytes() if x.is_valid else b"").split() for x in b.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [
                b.column("doc_id"), b.column("text_key"), pa.array([len(w) for w in split], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in split], pa.string()),
            ],
            names=["doc_id", "text_key", "n_words", "sha256"],
        )


def _shared_prefixes(documents: DataFrame) -> DataFrame:
    """``text_key``, ``prefix``, ``tree`` and ``crowded``, for the samples' prefixes that
    at least two different texts have.  ``tree`` is the shortest prefix whose group is
    small enough; where there is none, the prefix is ``crowded``."""
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[dict[str, np.ndarray]]:
            for b in pieces(batches):
                words = split_words(b.column("text"))
                hashes = words.hashes()
                start, prefix = samples(words, hashes)
                key = np.array(b.column("text_key"))[words.text_of_word()[start]]
                new = np.ones(len(start), bool)
                new[1:] = (prefix[1:] != prefix[:-1]) | (key[1:] != key[:-1])
                prefix, key = prefix[new], key[new]
                # Equal prefixes begin alike, so any place that has one tells its short prefix.
                at, whole = words.windows(hashes, PREFIX_WORDS)
                short_at, short = words.windows(hashes, SHORT_PREFIX)
                order = np.argsort(whole)
                place = at[order[np.searchsorted(whole, prefix, sorter=order)]] if len(prefix) else at[:0]
                yield {"short": short[np.searchsorted(short_at, place)], "prefix": prefix, "text_key": key}

        yield from pack(chunks(), buckets)

    def meet(_: int, records: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((records["text_key"], records["prefix"], records["short"]))
        short, prefix, key = (records[c][order] for c in ("short", "prefix", "text_key"))
        new = np.ones(len(order), bool)
        new[1:] = (prefix[1:] != prefix[:-1]) | (key[1:] != key[:-1])
        short, prefix, key = short[new], prefix[new], key[new]
        shared = _group_sizes(prefix) > 1
        short, prefix, key = short[shared], prefix[shared], key[shared]
        tree = np.where(_group_sizes(short) <= GROUP_TEXTS, short, prefix)
        crowded = (_group_sizes(short) > GROUP_TEXTS) & (_group_sizes(prefix) > GROUP_TEXTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(signed(prefix)), pa.array(signed(tree)), pa.array(crowded)],
            names=["text_key", "prefix", "tree", "crowded"],
        )

    packed = documents.select(F.xxhash64("text").alias("text_key"), "text")
    packed = packed.mapInArrow(send, packed_schema(["short", "prefix", "text_key"]))
    types = {"short": np.uint64, "prefix": np.uint64, "text_key": np.int64}
    return map_buckets(packed, types, meet, "text_key long, prefix long, tree long, crowded boolean")


def _group_sizes(keys: np.ndarray) -> np.ndarray:
    """For each key, how many are equal; equal ones are neighbours."""
    run = run_ids(keys)
    return np.bincount(run)[run]


def _listed(b: pa.RecordBatch, column: str) -> np.ndarray:
    """The prefixes in a list column, each with the text that lists it, as one number."""
    lists = b.column(column)
    prefixes = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return _of_text(prefixes, pa.compute.list_parent_indices(lists).to_numpy())


def _of_text(prefix: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One number for a prefix in a text."""
    return prefix ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _suspect_windows(b: pa.RecordBatch, column: str) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of the texts whose sample's prefix is in the text's ``column``."""
    words = split_words(b.column("text"))
    hashes = words.hashes()
    start, prefix = samples(words, hashes)
    text = words.text_of_word()[start] if len(start) else start
    inside = np.isin(_of_text(prefix, text), _listed(b, column))
    return words, hashes, start[inside], prefix[inside], text[inside]


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under each run of suffixes that have the same sample."""
    for b in pieces(batches):
        words, _, start, prefix, text = _suspect_windows(b, "prefixes")
        if not len(start):
            continue
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1] + 1) | (prefix[1:] != prefix[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        listed = _listed(b, "prefixes")
        order = np.argsort(listed)
        tree = b.column("trees").flatten().take(pa.array(order[np.searchsorted(listed, _of_text(prefix, text)[first], sorter=order)]))
        cut = zip(words.start[start[first]], words.end[start[last] + REPEAT_WORDS - 1])
        row = pa.array(text[first])
        yield pa.RecordBatch.from_arrays(
            [
                tree, b.column("doc_id").take(row), b.column("text_key").take(row),
                pa.array(start[first] - words.first[text[first]]),
                pa.array([words.data[i:j].tobytes() for i, j in cut], pa.binary()).cast(pa.string()),
            ],
            names=["tree", "doc_id", "text_key", "start", "text"],
        )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of each fragment that a smaller document's fragment of the same
    group holds.  Fragments are sorted by tree; whole groups are taken at a
    time, several small ones together."""

    def repeats(table: pa.Table) -> pa.RecordBatch:
        b = table.combine_chunks().to_batches()[0]
        words = split_words(b.column("text"))
        of_word, known = words.text_of_word(), np.unique(words.hashes(), return_inverse=True)[1]
        # Each fragment ends with a symbol of its own, so no repeat goes on in the next.
        ends = words.first[1:] + np.arange(b.num_rows)
        symbols = np.empty(len(known) + b.num_rows, np.int64)
        symbols[np.arange(len(known)) + of_word] = known
        symbols[ends] = len(known) + np.arange(b.num_rows)
        fragment = np.repeat(np.arange(b.num_rows), words.counts + 1)
        length = longest_repeats(symbols, np.array(b.column("doc_id"))[fragment])
        start = np.flatnonzero(length)
        stop = start + length[start]
        new = stop > np.append(0, np.maximum.accumulate(stop)[:-1])[: len(stop)]  # the others lie within
        start, stop, row = start[new], stop[new], fragment[start[new]]
        shift = np.array(b.column("start"))[row] - words.first[row] - row
        return pa.RecordBatch.from_arrays(
            [b.column("text_key").take(pa.array(row)), pa.array(start + shift), pa.array(stop + shift)],
            names=["text_key", "start", "stop"],
        )

    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(h.nbytes for h in held) < PIECE_BYTES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        tree = table.column("tree").to_numpy()
        cut = int(np.searchsorted(tree, tree[-1]))  # the last group may go on
        if cut:
            yield repeats(table.slice(0, cut))
        held = table.slice(cut).to_batches()
    if held:
        yield repeats(pa.Table.from_batches(held))


def _whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash at full depth of each suffix with a crowded prefix, and where in
    its text such suffixes start."""
    for b in pieces(batches):
        words, hashes, start, _, text = _suspect_windows(b, "crowded")
        if len(start):
            at, window = words.windows(hashes, REPEAT_WORDS)
            window = window[np.searchsorted(at, start)]
            order = np.lexsort((start, window, text))
            start, window, text = start[order], window[order], text[order]
            new = np.append(True, (window[1:] != window[:-1]) | (text[1:] != text[:-1]))
            offsets = pa.array(np.append(np.flatnonzero(new), len(new)).astype(np.int32))
            row = pa.array(text[new])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(signed(window[new])), b.column("doc_id").take(row), b.column("text_key").take(row),
                    pa.ListArray.from_arrays(offsets, pa.array(start - words.first[text])),
                ],
                names=["window", "doc_id", "text_key", "starts"],
            )


def _cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """The words outside all spans, joined by blanks, and how many are inside."""
    out = []
    for text, first, last in zip(texts, starts, stops):
        words = text.encode().split()
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, np.asarray(first), 1)
        np.add.at(edge, np.asarray(last), -1)
        stay = np.cumsum(edge[:-1]) == 0
        out.append((b" ".join(w for w, s in zip(words, stay) if s).decode(), int((~stay).sum())))
    return pd.DataFrame(out, columns=["kept", "n_removed"])


def cut_repeats(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find what earlier documents hold, and what is left.

    Returns a row for each document (doc_id, text_key, n_words, sha256 of all
    its words joined by blanks, and ``first_id``, the smallest id with the same
    text), and a row for each text of which a part goes: text_key, ``kept`` and
    ``n_removed``.  Of a document that isn't its text's first, everything goes
    if it has REPEAT_WORDS words.  Null and empty texts have no words.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    described = saved(rows.mapInArrow(_describe, "doc_id long, text_key long, n_words long, sha256 string"), "described")
    first = described.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    described = described.join(first, "text_key")

    shared = _shared_prefixes(documents).groupBy("text_key").agg(
        F.collect_list(F.when(~F.col("crowded"), F.struct("prefix", "tree"))).alias("small"),
        F.collect_list(F.when(F.col("crowded"), F.col("prefix"))).alias("crowded"),
    )
    # One document of each text is enough.
    holders = shared.join(first, "text_key").select(F.struct(F.col("first_id").alias("doc_id"), "text_key").alias("of"), "small", "crowded")
    suspects = rows.withColumn("id", F.struct("doc_id", "text_key")).join(holders, F.col("id") == F.col("of"))
    suspects = suspects.select(
        "doc_id", "text_key", "text", F.col("small.prefix").alias("prefixes"), F.col("small.tree").alias("trees"), "crowded"
    )
    suspects = saved(suspects, "suspects")

    fragments = suspects.where("size(prefixes) > 0").mapInArrow(
        _fragments, "tree long, doc_id long, text_key long, start long, text string"
    )
    grouped = fragments.repartition("tree").sortWithinPartitions("tree")
    spans = grouped.mapInArrow(_build_trees, "text_key long, start long, stop long")

    windows = saved(
        suspects.where("size(crowded) > 0").mapInArrow(_whole_windows, "window long, doc_id long, text_key long, starts array<long>"), "crowds"
    )
    smallest = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    later = windows.join(smallest.where("least < most"), "window").where("least < doc_id")
    later = later.select("text_key", F.explode("starts").alias("start"))
    later = saved(later.withColumn("stop", F.col("start") + REPEAT_WORDS), "crowded-spans")

    spans = spans.union(later).groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    texts = suspects.dropDuplicates(["text_key"]).select("text_key", "text").join(spans, "text_key")
    cut = F.pandas_udf(_cut, "kept string, n_removed long")
    return described, texts.select("text_key", cut("text", "spans.start", "spans.stop").alias("cut")).select("text_key", "cut.*")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many go, and a digest of those that stay."""
    described, cut = cut_repeats(corpus_table(spark, tables_dir, "documents"))
    cut = cut.select("text_key", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= REPEAT_WORDS)
    return described.join(cut, "text_key", "left").select(
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"),
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )
