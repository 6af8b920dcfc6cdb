"""Find near-duplicate texts: an exact Jaccard join on five-word shingles.

Two texts link when their shingle sets overlap by at least 80 % of their union.
The join uses prefixes that adapt to the data.  All shingles have one global
order, rare ones first.  Of two sets that link, the first ``n - ceil(0.8 n) + l``
shingles of each share at least ``l``, for any ``l``.  Each document chooses the
``l`` at which its expected number of candidates, weighed against the longer
prefix, costs least; a pair is compared only if it shares as many as the smaller
``l`` of both asks for.

Shingles in the prefixes of many documents don't produce pairs.  Their documents
are compared in blocks, and a block reports only as many links as it takes to
connect what is linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.buckets import bucket_count, map_buckets, pack, packed_schema
from shoplens.llm.components import connected_components
from shoplens.llm.storage import corpus_table, saved
from shoplens.llm.words import mix, pieces, signed, split_words

SHINGLE_WORDS = 5
#: Least overlap of linked sets, in percent of their union.
SIMILAR_PERCENT = 80
#: Longest extension of a prefix.
MOST_MATCHES = 4
#: What a comparison costs, against reading one entry of a shingle's list.
COMPARE_COST = 64.0
#: Documents of one shingle that are paired up; more are compared in blocks.
PAIRED = 16
BLOCK = 1024
#: Counters of the frequency estimate, whatever the size of the corpus.
COUNTERS = 1 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  Letters A to Z are
    folded; a text of fewer words is one shingle, one without words has none."""
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    at, window = words.windows(hashes, SHINGLE_WORDS)
    first = np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts.tolist()):
        if n >= SHINGLE_WORDS:
            x = np.sort(window[first[i] : first[i + 1]])
            yield x[np.append(True, x[1:] != x[:-1])]
        elif n:
            short = hashes[words.first[i] : words.first[i + 1]]
            spread = mix(short + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(n)]))
        else:
            yield np.zeros(0, np.uint64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_frequencies(documents: DataFrame) -> np.ndarray:
    """An estimate of how many documents hold a shingle, from all documents.

    Shingles share COUNTERS counters, so the estimate takes 4 MB at any size of
    the corpus; only which shingles are common matters, never the exact count.
    """
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for b in pieces(batches):
            total += np.bincount(_counter(np.concatenate(list(shingle_sets(b.column("text"))))), minlength=COUNTERS)
        parts = [x.astype(np.float32).tobytes() for x in np.split(total, slices)]
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(range(slices), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for k, x in zip(b.column("bucket").to_pylist(), b.column("counts")):
                total[k] = total.get(k, 0) + np.frombuffer(x.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array(total, pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())}
        )

    schema = packed_schema(["counts"])
    rows = documents.select("text").mapInArrow(count, schema).repartition("bucket").mapInArrow(add, schema).collect()
    out = np.zeros((slices, COUNTERS // slices), np.float32)
    for r in rows:
        out[r["bucket"]] = np.frombuffer(r["counts"], np.float32)
    return out.ravel()


def prefix_of(shingles: np.ndarray, frequency: np.ndarray, noise: float) -> tuple[np.ndarray, int]:
    """The prefix a document is found by, and the matches it asks for."""
    n = len(shingles)
    overlap = (SIMILAR_PERCENT * n + 99) // 100
    often = frequency[_counter(shingles)]
    # Classes of frequency, a quarter of a power of two wide, come before the hash.
    order = np.lexsort((shingles, (4 * np.log2(often + 1)).astype(np.int64)))
    most = min(MOST_MATCHES, overlap)
    longest = order[: n - overlap + most]
    lists = np.cumsum(np.maximum(often[longest] - noise, 0) + 1)[n - overlap :]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(lists * (1 + COMPARE_COST / 4.0 ** (matches - 1)))) + 1
    return shingles[longest[: n - overlap + best]], best


def _documents_and_prefixes(documents: DataFrame, frequency: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """A row for each document (doc_id, text_key, n_shingles, set_key), and the
    packed prefixes of all sets."""
    spark = documents.sparkSession
    buckets, noise = bucket_count(spark), float(np.median(frequency))
    shared = spark.sparkContext.broadcast(frequency)
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            sets = list(shingle_sets(b.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"), b.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_keys(sets), pa.int64()),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_key"],
            )

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[dict[str, np.ndarray]]:
            for b in pieces(batches):
                sets = [s for s in shingle_sets(b.column("text")) if len(s)]
                if not sets:
                    continue
                found = [prefix_of(s, shared.value, noise) for s in sets]
                sizes = [len(p) for p, _ in found]
                yield {
                    "shingle": np.concatenate([p for p, _ in found]),
                    "set_key": np.repeat(_set_keys(sets), sizes),
                    "size": np.repeat(np.array([len(s) for s in sets], np.int32), sizes),
                    "matches": np.repeat(np.array([m for _, m in found], np.int8), sizes),
                }

        yield from pack(chunks(), buckets)

    described = rows.mapInArrow(describe, "doc_id long, text_key long, n_shingles long, set_key long")
    return described, rows.select("text").mapInArrow(prefixes, packed_schema(["shingle", "set_key", "size", "matches"]))


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash for each set; equal sets have equal keys."""
    return signed(mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)))


def _meet(_: int, records: dict[str, np.ndarray]) -> Iterable[pa.RecordBatch]:
    """Pairs of sets that share shingles of one bucket.  In a crowd (more than
    PAIRED sets with one shingle) every set is paired with the first only."""
    order = np.lexsort((records["set_key"], records["shingle"]))
    shingle, key = records["shingle"][order], records["set_key"][order]
    size, matches = records["size"][order], records["matches"][order]
    new = np.ones(len(order), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])  # copies have the same set
    shingle, key, size, matches = shingle[new], key[new], size[new], matches[new]
    first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    count = np.diff(np.append(first, len(shingle)))
    crowd = np.repeat(count > PAIRED, count)
    pairs = []
    few = np.flatnonzero(np.repeat((count > 1) & (count <= PAIRED), count))
    for step in range(1, PAIRED):
        a = few[few + step < len(shingle)]
        b = a + step
        a, b = a[shingle[a] == shingle[b]], b[shingle[a] == shingle[b]]
        if not len(a):
            break
        near = 100 * np.minimum(size[a], size[b]).astype(np.int64) >= SIMILAR_PERCENT * np.maximum(size[a], size[b])
        a, b = a[near], b[near]
        pairs.append((key[a], key[b], np.minimum(matches[a], matches[b]), np.zeros(len(a), bool)))
    member = np.flatnonzero(crowd)
    lead = np.repeat(first, count)[member]
    pairs.append((key[lead], key[member], np.ones(len(member), np.int8), np.ones(len(member), bool)))
    a, b, need, many = map(np.concatenate, zip(*pairs))
    if not len(a):
        return
    order = np.lexsort((many, b, a))
    a, b, need, many = a[order], b[order], need[order], many[order]
    start = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (many[1:] != many[:-1])))
    shared = np.diff(np.append(start, len(a)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(a[start]), pa.array(b[start]), pa.array(shared.astype(np.int32)), pa.array(need[start].astype(np.int32)), pa.array(many[start])],
        names=["a", "b", "shared", "need", "crowd"],
    )


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with so many common members link."""
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            linked.append(bool(similar((both[1:] == both[:-1]).sum(), len(x), len(y))))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    g = len(sets)
    owner = np.repeat(np.arange(g), [len(s) for s in sets])
    member = np.concatenate(sets)
    order = np.argsort(member, kind="stable")
    member, owner = member[order], owner[order]
    first = np.flatnonzero(np.append(True, member[1:] != member[:-1]))
    count = np.diff(np.append(first, len(member)))
    total = np.zeros((g, g), np.float32)
    frequent = np.flatnonzero(count > PAIRED)
    for part in np.array_split(frequent, max(1, -(-len(frequent) // 2048))):
        held = np.zeros((g, len(part)), np.float32)
        for j, k in enumerate(part):
            held[owner[first[k] : first[k] + count[k]], j] = 1
        total += held @ held.T
    rare = np.flatnonzero(np.repeat((count > 1) & (count <= PAIRED), count))
    cells = np.zeros(0, np.int64)
    for step in range(1, PAIRED):
        a = rare[rare + step < len(member)]
        a = a[member[a] == member[a + step]]
        cells = np.concatenate([cells, owner[a] * g + owner[a + step]])
    rest = np.bincount(cells, minlength=g * g).reshape(g, g)
    total += rest + rest.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a matrix of links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.where(linked, roots[None, :], len(linked)).min(axis=1, initial=len(linked))
        lower = np.minimum(roots, lower)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what is linked within each block, sorted by block."""

    def links(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        size = np.array([len(s) for s in sets], np.float64)
        root = local_roots(similar(common_members(sets).astype(np.float64), size[:, None], size[None, :]))
        a = np.array(keys, np.int64)
        tied = root != np.arange(len(a))
        return pa.RecordBatch.from_arrays([pa.array(a[root[tied]]), pa.array(a[tied])], names=["a", "b"])

    now, keys, sets = None, [], []
    for batch in batches:
        blocks = zip(*(batch.column(c).to_pylist() for c in ("lead", "i", "j")))
        for block, key, held in zip(blocks, batch.column("member").to_pylist(), batch.column("set")):
            if block != now and len(keys) > 1:
                yield links(keys, sets)
            if block != now:
                now, keys, sets = block, [], []
            keys.append(key)
            sets.append(np.frombuffer(held.as_buffer(), np.uint64))
    if len(keys) > 1:
        yield links(keys, sets)


def _sets_of(documents: DataFrame, described: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and its packed ``set``, from one document of each."""
    one = described.groupBy(F.col("set_key").alias("key")).agg(F.min(F.struct("doc_id", "text_key")).alias("of"))
    one = one.join(keys, "key", "left_semi")
    rows = documents.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("id"), "text"
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            sets = [s.tobytes() for s in shingle_sets(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("key"), pa.array(sets, pa.binary())], names=["key", "set"])

    texts = rows.join(one, F.col("id").eqNullSafe(F.col("of"))).select("key", "text")
    return saved(texts.mapInArrow(build, "key long, set binary").groupBy("key").agg(F.first("set").alias("set")), "sets")


def _linked_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A row for each document (doc_id, text_key, n_shingles, set_key), and the
    ``root`` of each set_key that links with another."""
    described, prefixes = _documents_and_prefixes(documents, shingle_frequencies(documents))
    described = saved(described, "shingle-counts")
    types = {"shingle": np.uint64, "set_key": np.int64, "size": np.int32, "matches": np.int8}
    met = map_buckets(prefixes, types, _meet, "a long, b long, shared int, need int, crowd boolean")
    met = met.groupBy("a", "b", "crowd").agg(F.sum("shared").alias("shared"), F.first("need").alias("need"))
    met = saved(met.where("crowd or shared >= need").select("a", "b", "crowd"), "candidates")

    sets = _sets_of(documents, described, met.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    pairs = (
        met.where("not crowd")
        .join(sets.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
        .join(sets.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
    )
    links = pairs.select("a", "b", "set_a", "set_b").mapInArrow(_compare_pairs, "a long, b long")
    crowds = met.where("crowd").select(F.col("a").alias("lead"), F.col("b").alias("member"))
    blocks = crowds.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    dealt = crowds.join(blocks, "lead").select(
        "lead", "member", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    dealt = dealt.select("lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "member")
    dealt = dealt.join(sets.withColumnRenamed("key", "member"), "member").repartition("lead", "i", "j")
    in_blocks = dealt.sortWithinPartitions("lead", "i", "j").mapInArrow(_compare_blocks, "a long, b long")
    return described, connected_components(links.union(in_blocks)).withColumnRenamed("node", "set_key")


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component_id``: the
    smallest doc_id that links lead to, itself included.

    A row for each row of ``documents``, whose other columns are not read.
    Documents without words link with nothing.  A null doc_id takes part, but
    is no smallest id unless a group has no other.
    """
    described, roots = _linked_sets(documents)
    smallest = described.groupBy("set_key").agg(F.min("doc_id").alias("least"))
    smallest = smallest.join(roots, "set_key", "left")
    smallest = smallest.withColumn("root", F.coalesce("root", "set_key"))
    of_root = smallest.groupBy("root").agg(F.min("least").alias("component_id"))
    component = smallest.join(of_root, "root").select("set_key", "component_id")
    alone = F.col("n_shingles") == 0
    return described.join(component, "set_key").select(
        "doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_similar_documents(documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones, that of the smallest id;
    all columns are unchanged.  Groups are told apart by their texts, as ids may
    be null or repeated.  Documents without words link with nothing and all stay."""
    described, roots = _linked_sets(documents)
    id_order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = described.where("n_shingles > 0").groupBy("set_key").agg(F.min(id_order).alias("first"))
    first = first.join(roots, "set_key", "left").groupBy(F.coalesce("root", "set_key").alias("root")).agg(F.min("first").alias("first"))
    kept = first.select(F.struct("first.doc_id", "first.text_key").alias("of"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = documents.where(has_words).select(
        F.struct("*").alias("row"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("id"),
    )
    one = rows.join(kept, F.col("id").eqNullSafe(F.col("of"))).dropDuplicates(["of"]).select("row.*")
    return one.union(documents.where(~has_words))


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    found = similar_documents(corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")
