"""Score texts with a bigram model whose counts live in a Bloom filter.

The filter holds no count as a number.  A word or bigram seen c times is entered
once for each level up to the logarithm of c, and a reader probes level after level
until one is missing.  Probabilities interpolate the bigram's share of its first
word with the second word's own share; the weights depend on how common the first
word is, and are fitted by leaving out the occurrence that is being scored.

Memory stays fixed at any size of the corpus, and the bounds don't change a score.
The filter is sent in parts of at most FILTER_BYTES.  With several, the levels that each
holds for a text are stored, without the text, and put together at the end.  At most COMMON_WORDS words are sent
to all tasks, with their exact counts and the levels that the filter holds for them;
exact counts of the others are joined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buckets import bucket_count, bucket_of, map_buckets, pack, packed_schema
from shoplens.llm.storage import corpus_table, saved
from shoplens.llm.words import mix, pieces, signed, split_words

COMMON_WORDS = 1 << 20
FILTER_BYTES = 128 << 20
#: Tokens of texts whose stored levels are read together; a longer text is read alone.
GROUP_TOKENS = 100_000
BITS_PER_LEVEL = 12
PROBES = 6
#: Each level stands for counts so many times greater.
LEVEL_BASE = 1.5
_GRID = np.linspace(0.02, 0.98, 25)
#: The token after each text's last word, which also stands before its first.
_END = mix(np.array([0xE0D], np.uint64))
_LOW = np.uint64((1 << 40) - 1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and where each text's begin.  A to Z are folded;
    every text, a null one too, has an end token after its words."""
    words = split_words(texts)
    first = words.first + np.arange(len(words.first))
    out = np.empty(first[-1], np.uint64)
    ends = first[1:] - 1
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = words.hashes(lower=True)
    out[ends] = _END
    return out, first


def before(token: np.ndarray) -> np.ndarray:
    """The token before each; the end token stands before a text's first."""
    return np.concatenate([_END, token[:-1]])


def bigrams(token: np.ndarray) -> np.ndarray:
    return mix(mix(before(token) + np.uint64(1)) ^ token)


def single(token: np.ndarray) -> np.ndarray:
    """What a word itself is entered as, beside the bigrams."""
    return mix(token)


def levels(counts: np.ndarray) -> np.ndarray:
    """How many levels a count is entered at."""
    return 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _walk(low: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for an entry's level begin, and the step between them;
    both are taken modulo the size of the slice."""
    h = mix(low + (np.uint64(level) << np.uint64(40)))
    return h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)


@dataclass(frozen=True)
class CountFilter:
    """Some of the filter's slices: ``start`` is where each slice's bytes begin,
    ``bits`` its size; -1 marks a slice that isn't here."""

    data: np.ndarray
    start: np.ndarray
    bits: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each word or bigram, 0 if never seen or not in these slices.
        Common ones have most levels to probe and repeat most, so each is looked up once."""
        gram, which = np.unique(grams, return_inverse=True)
        bucket = bucket_of(gram, len(self.start)).astype(np.int64)
        found = np.zeros(len(gram), np.uint8)
        left = np.flatnonzero((self.start[bucket] >= 0) & (self.bits[bucket] > 0))
        bucket = bucket[left]
        low, start, bits = gram[left] & _LOW, self.start[bucket], self.bits[bucket].astype(np.uint64)
        level = 0
        while len(left):
            level += 1
            place, step = (x % bits for x in _walk(low, level))
            held = np.ones(len(left), np.uint8)
            for i in range(PROBES):
                if i:
                    place += step
                    np.minimum(place, place - bits, out=place)  # below 0, the difference wraps to a huge number
                byte = self.data[start + (place >> np.uint64(3)).view(np.int64)]
                held &= byte >> (place & np.uint64(7)).astype(np.uint8)
            on = np.flatnonzero(held & np.uint8(1))
            left, low, start, bits = left[on], low[on], start[on], bits[on]
            found[left] = level
        return found[which]


@dataclass(frozen=True)
class WordCounts:
    """Exact counts of common words (sorted by hash), and totals of all.
    ``first`` is where the hashes with each value of their upper bits begin."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    first: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        bits = max(1, len(self.words).bit_length())
        upper = (self.words >> np.uint64(64 - bits)).astype(np.int64)
        object.__setattr__(self, "first", np.append(0, np.cumsum(np.bincount(upper, minlength=1 << bits))))

    def places(self, token: np.ndarray) -> np.ndarray:
        """Where the common words are in ``words``, -1 for others."""
        out = np.full(len(token), -1, np.int64)
        upper = (token >> np.uint64(64 - (len(self.first) - 1).bit_length() + 1)).astype(np.int64)
        at, end = self.first[upper], self.first[upper + 1]
        left = np.flatnonzero(at < end)
        while len(left):  # few hashes share their upper bits
            here = at[left]
            same = self.words[here] == token[left]
            out[left[same]] = here[same]
            at[left] += 1
            left = left[~same & (here + 1 < end[left])]
        return out


@dataclass(frozen=True)
class Levels:
    """Probabilities by level: all that a score depends on are the levels of the
    word before, of the bigram and of the word itself, numbered as one cell."""

    #: Mean count of the words of each level, from level 0 (never seen).
    means: np.ndarray
    total: int
    distinct: int

    def cells(self, own: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The cell of each token of whole texts."""
        n = len(self.means)
        own, pair = (np.minimum(x, n - 1).astype(np.int64) for x in (own, pair))
        context = np.maximum(np.roll(own, 1), pair)  # the last token is an end, as before the first
        return (context * n + pair) * n + own

    def probabilities(self, weights: np.ndarray | float, left_out: int = 0) -> np.ndarray:
        """The probability of each cell, with so many occurrences left out, by the
        weight of a word's own probability for each level of the word before."""
        n = len(self.means)
        level = np.arange(n)
        # A bigram's level stands for the middle of its counts.
        pair = np.where(level > 3, np.round((1 + LEVEL_BASE) / 2 * LEVEL_BASE ** (level - 1.0)), level)
        pair, context = np.maximum(pair - left_out, 0), np.maximum(self.means - left_out, 1)
        other = np.minimum(pair[None, :] / context[:, None], 1)[:, :, None]
        share = (self.means + 1) / (self.total + self.distinct + 1)
        weight = np.broadcast_to(weights, n)[:, None, None]
        return (weight * share + (1 - weight) * other).ravel()


def count_words(documents: DataFrame) -> DataFrame:
    """``token`` (hash) and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _merged(batches, tokens_only=True):
            yield pa.RecordBatch.from_arrays([pa.array(signed(chunk["gram"])), pa.array(chunk["n"].astype(np.int64))], names=["token", "n"])

    counted = documents.select("text").mapInArrow(count, "token long, n long")
    return saved(counted.groupBy("token").agg(F.sum("n").alias("n")), "words")


def _merged(batches: Iterator[pa.RecordBatch], tokens_only: bool) -> Iterator[dict[str, np.ndarray]]:
    """Distinct tokens or bigrams and their counts, of many texts at a time."""
    held, n = [], 0

    def merge() -> dict[str, np.ndarray]:
        gram, count = np.unique(np.concatenate(held), return_counts=True)
        return {"gram": gram, "n": count.astype(np.int32)}

    for b in pieces(batches):
        token = tokens(b.column("text"))[0]
        held.append(token if tokens_only else bigrams(token))
        n += len(token)
        if n > 4_000_000:
            yield merge()
            held, n = [], 0
    if held:
        yield merge()


def common_words(counted: DataFrame) -> tuple[WordCounts, int]:
    """The common words, and the count from which a word is common."""
    size = F.floor(4 * F.log2("n")).cast("int")
    classes = counted.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect()
    least, taken = None, 0
    for row in sorted(classes, key=lambda r: -r["size"]):
        taken += row["words"]
        if taken > COMMON_WORDS:
            break
        least = row["size"]
    rows = counted.where(size >= least) if least is not None else counted.limit(0)
    table = rows.toArrow()
    word, n = (table.column(c).to_numpy() for c in ("token", "n"))
    word = word.view(np.uint64)
    order = np.argsort(word)
    totals = sum(r["n"] for r in classes), sum(r["words"] for r in classes)
    return WordCounts(word[order], n[order], *totals), 1 << 31 if least is None else least


def word_levels(counted: DataFrame, words: WordCounts) -> Levels:
    """The mean count of the words of each level."""
    level = F.floor(F.log("n") / math.log(LEVEL_BASE) + 1e-9).cast("int") + 1
    found = {r["level"]: r["mean"] for r in counted.groupBy(level.alias("level")).agg(F.avg("n").alias("mean")).collect()}
    means = [found.get(i, LEVEL_BASE ** (i - 1)) for i in range(1, max(found, default=0) + 1)]
    return Levels(np.array([0.0, *means]), words.total, words.distinct)


def build_filter(documents: DataFrame, counted: DataFrame) -> DataFrame:
    """The slices of the filter of all words and bigrams: ``bucket``, ``size`` and ``bits``."""
    buckets = bucket_count(documents.sparkSession)

    def packed(chunks: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        # 40 bits beside the bucket tell entries apart well enough for a filter.
        chunks = (
            {
                "gram": c["gram"], "low": (c["gram"] & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                "high": ((c["gram"] >> np.uint64(32)) & np.uint64(0xFF)).astype(np.uint8), "n": c["n"],
            }
            for c in chunks
        )
        yield from pack(chunks, buckets, keep_hash=False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(_merged(batches, tokens_only=False))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[dict[str, np.ndarray]]:
            for b in batches:
                gram = single(b.column("token").to_numpy().view(np.uint64))
                # A count beyond 32 bits goes as several records.
                full, rest = np.divmod(b.column("n").to_numpy(), 1 << 30)
                n = np.concatenate([rest, np.full(full.sum(), 1 << 30)])
                yield {"gram": np.concatenate([gram, np.repeat(gram, full)]), "n": n.astype(np.int32)}

        yield from packed(chunks())

    def enter(bucket: int, records: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        low = records["low"] | (records["high"].astype(np.uint64) << np.uint64(32))
        gram, which = np.unique(low, return_inverse=True)
        level = levels(np.bincount(which, records["n"]))
        size = 8 * -(-int(level.sum()) * BITS_PER_LEVEL // 8)
        bits = np.zeros(size, np.uint8)
        for at in range(1, int(level.max()) + 1):
            first, step = _walk(gram[level >= at], at)
            for i in range(PROBES):
                bits[(first + np.uint64(i) * step) % np.uint64(size)] = 1
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array([bucket], pa.int32()), "size": pa.array([size], pa.int64()), "bits": [np.packbits(bits, bitorder="little").tobytes()]}
        )

    schema = packed_schema(["low", "high", "n"])
    entries = documents.select("text").mapInArrow(count, schema).union(counted.select("token", "n").mapInArrow(take, schema))
    types = {"low": np.uint32, "high": np.uint8, "n": np.int32}
    return saved(map_buckets(entries, types, enter, "bucket int, size long, bits binary"), "filter")


def filter_parts(slices: DataFrame) -> list[dict[int, int]]:
    """Buckets and sizes of the slices in each part of the filter, of at most
    FILTER_BYTES (or one slice, if larger)."""
    parts: list[dict[int, int]] = [{}]
    held = 0
    for bucket, size in sorted((r["bucket"], r["size"]) for r in slices.select("bucket", "size").collect()):
        if held and held + size // 8 > FILTER_BYTES:
            parts.append({})
            held = 0
        parts[-1][bucket] = size
        held += size // 8
    return parts


def read_part(slices: DataFrame, part: dict[int, int], buckets: int) -> CountFilter:
    start, bits = np.full(buckets, -1, np.int64), np.zeros(buckets, np.int64)
    data, at = np.zeros(max(1, sum(size // 8 for size in part.values())), np.uint8), 0
    if part:
        for r in slices.where(F.col("bucket").between(min(part), max(part))).toLocalIterator():
            start[r["bucket"]], bits[r["bucket"]] = at, r["size"]
            data[at : at + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
            at += len(r["bits"])
    return CountFilter(data, start, bits)


@dataclass(frozen=True)
class Reader:
    """One part of the filter, and what it holds for the common words."""

    words: WordCounts
    part: CountFilter
    common: np.ndarray

    def levels(self, token: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Levels of the tokens and of their bigrams, 0 for those in other parts."""
        own = np.append(self.common, np.uint8(0))[place]
        rare = np.flatnonzero(place < 0)
        own[rare] = self.part.levels(single(token[rare]))
        return own, self.part.levels(bigrams(token))


#: What is known of a text beside its levels; the last two are what common words add.
_TEXT = "doc_id long, text_key long, copies long, n_tokens long, n_known long, base_score double"
#: Reads groups of whole texts: their _TEXT rows, and the levels of all their tokens and bigrams.
_Read = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]


def _read_texts(shared: Broadcast) -> _Read:
    """Look the texts up in one part of the filter."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        words = shared.value.words
        floor = math.log10(words.total + words.distinct + 1)
        logs = np.append(np.log10(words.counts + 1), 0.0)
        for b in pieces(batches):
            token, first = tokens(b.column("text"))
            place = words.places(token)
            length = np.diff(first)
            text = pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"), b.column("text_key"), pa.array(np.ones_like(length)), pa.array(length),
                    pa.array(np.add.reduceat((place >= 0).astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(logs[place], first[:-1]) - length * floor),
                ],
                names=["doc_id", "text_key", "copies", "n_tokens", "n_known", "base_score"],
            )
            yield text, *shared.value.levels(token, place)

    return read


def _store_levels(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """The levels that one part of the filter holds for each text, without the text."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, own, pair in _read_texts(shared)(batches):
            end = np.cumsum(text.column("n_tokens").to_numpy())
            packed = [zlib.compress(own[i:j].tobytes() + pair[i:j].tobytes(), 1) for i, j in zip([0, *end], end)]
            yield text.append_column("levels", pa.array(packed, pa.binary()))

    return saved(rows.mapInArrow(store, f"{_TEXT}, levels binary"), "levels")


def _join_levels(parts: list[DataFrame]) -> DataFrame:
    """One row for each text and id, with the levels from all parts."""
    first = [F.first(c).alias(c) for c in ("n_tokens", "n_known", "base_score")]
    copies = F.expr(f"count(1) div {len(parts)}").alias("copies")
    # Copies of a row have equal levels, of which a set holds one.
    return reduce(DataFrame.union, parts).groupBy("doc_id", "text_key").agg(copies, *first, F.collect_set("levels").alias("levels"))


def _read_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Read what _join_levels returns."""
    for batch in batches:
        group = np.cumsum(batch.column("n_tokens").to_numpy()) // GROUP_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for b in (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i):
            both = [
                np.maximum.reduce([np.frombuffer(zlib.decompress(x), np.uint8) for x in row]).reshape(2, -1)
                for row in b.column("levels").to_pylist()
            ]
            yield b.drop_columns(["levels"]), *np.concatenate(both, axis=1)


def fit_weights(training: DataFrame, read: _Read, by_level: Levels) -> np.ndarray:
    """The weight of a word's own probability, for each level of the word before.

    Fitted on all training texts, of which each task returns only how many tokens
    fall into each cell.  Each token is scored as if its own occurrence had not been counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(by_level.means) ** 3, np.int64)
        for text, own, pair in read(batches):
            copies = np.repeat(text.column("copies").to_numpy(), text.column("n_tokens").to_numpy())
            seen += np.bincount(by_level.cells(own, pair), copies, len(seen)).astype(np.int64)
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], names=["cell", "n"])

    n = len(by_level.means)
    rows = training.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cell, seen = (rows.column(c).to_numpy() for c in ("cell", "n"))
    total = [np.bincount(cell // n**2, seen * np.log(by_level.probabilities(w, left_out=1)[cell]), n) for w in _GRID]
    return _GRID[np.argmax(np.array(total)[::-1], axis=0) * -1 - 1]


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``documents`` by what ``training`` teaches.

    Returns doc_id, text_key (hash of the text), n_tokens, n_known (tokens that
    the training texts hold), train_tokens, base_score (sum of the logarithms of
    add-one word probabilities) and score (log10 of the text's probability under
    the bigram model).  Both tables need doc_id and text; a null text is empty.
    """
    spark = documents.sparkSession
    counted = count_words(training)
    words, least = common_words(counted)
    by_level = word_levels(counted, words)
    slices = build_filter(training, counted)
    rows, taught = (
        d.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text") for d in (documents, training)
    )

    def share(part: dict[int, int]) -> Broadcast:
        held = read_part(slices, part, bucket_count(spark))
        some = np.array_split(words.words, 1 + len(words.words) // GROUP_TOKENS)  # keeps the lookup's arrays small
        return spark.sparkContext.broadcast(Reader(words, held, np.concatenate([held.levels(single(w)) for w in some])))

    parts = filter_parts(slices)
    if len(parts) == 1:
        shared = share(parts[0])
        read, to_score, to_fit = _read_texts(shared), rows, taught
    else:
        found = []
        for part in parts:
            shared = share(part)
            found.append((_store_levels(rows, shared), _store_levels(taught, shared)))
            if part is not parts[-1]:
                shared.unpersist()
        read, (to_score, to_fit) = _read_levels, (_join_levels(list(x)) for x in zip(*found))
    out = saved(_score(to_score, read, by_level, fit_weights(to_fit, read, by_level)), "scores")

    # Words that aren't common: their exact counts are joined to their texts.
    def uncommon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            token, first = tokens(b.column("text"))
            at = np.flatnonzero(shared.value.words.places(token) < 0)
            row = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([b.column("text_key").take(pa.array(row)), pa.array(signed(token[at]))], names=["text_key", "token"])

    if len(words.words) < words.distinct:
        distinct = rows.select("text_key", "text")
        rare = counted.where(F.floor(4 * F.log2("n")) < least)
        found = distinct.mapInArrow(uncommon, "text_key long, token long").join(rare, "token")
        copies = out.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
        found = found.groupBy("text_key").agg(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
        found = found.join(copies, "text_key").select("text_key", F.expr("known div copies").alias("known"), (F.col("logs") / F.col("copies")).alias("logs"))
        out = out.join(found, "text_key", "left").withColumns(
            {"n_known": F.col("n_known") + F.coalesce("known", F.lit(0)), "base_score": F.col("base_score") + F.coalesce("logs", F.lit(0.0))}
        )
    return out.select("doc_id", "text_key", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")


def _score(rows: DataFrame, read: _Read, by_level: Levels, weights: np.ndarray) -> DataFrame:
    """Scores of the texts, and what common words add to the other columns."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(by_level.probabilities(weights))
        for text, own, pair in read(batches):
            length, copies = (text.column(c).to_numpy() for c in ("n_tokens", "copies"))
            total = np.add.reduceat(logs[by_level.cells(own, pair)], np.cumsum(length) - length)
            scored = text.drop_columns(["copies"]).append_column("score", pa.array(total))
            yield scored.take(pa.array(np.repeat(np.arange(len(copies)), copies))) if copies.max() > 1 else scored

    return rows.mapInArrow(score, "doc_id long, text_key long, n_tokens long, n_known long, base_score double, score double")


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether an id's checksum falls into a fold; a null id is in none."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by the six sevenths that aren't held out."""
    documents = corpus_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    found = score_texts(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
