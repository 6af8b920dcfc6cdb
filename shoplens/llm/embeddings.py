"""Near-duplicate embeddings: random hyperplanes, exact cosines, components.

Each vector's signs against random hyperplanes are its address in a table.
Similar vectors share an address in at least one of several tables, and only
vectors with the same address are compared.  The number of hyperplanes grows
with the logarithm of the input, so that addresses stay small, and the number of
tables follows from the share of links that may be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.jaccard import local_roots
from shoplens.llm.storage import corpus_table, saved

SIMILAR = 0.98
#: Share of links at exactly SIMILAR that no table finds; closer ones are safer.
MISSED = 1e-5
#: Vectors compared at once.
BLOCK = 1024
#: Rows of small blocks that are compared in one go.
SMALL = 128


def table_shape(vectors: int) -> tuple[int, int]:
    """Tables and hyperplanes of each for so many vectors."""
    planes = min(30, max(8, math.ceil(math.log2(max(vectors, 1) / 64))))
    together = (1 - math.acos(SIMILAR) / math.pi) ** planes
    return math.ceil(math.log(MISSED) / math.log(1 - together)), planes


@lru_cache(maxsize=4)
def _hyperplanes(dimensions: int, count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([7, dimensions])).standard_normal((dimensions, count))


def addresses(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """Each vector's address in each table."""
    signs = vectors @ _hyperplanes(vectors.shape[1], tables * planes) > 0
    return signs.reshape(-1, tables, planes) @ (1 << np.arange(planes))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _deal(tables: int, planes: int):
    """A row for each vector and table."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for d in np.unique(sizes).tolist():
                b = batch.filter(pa.array(sizes == d))
                found = addresses(_matrix(b.column("vector"), d), tables, planes).astype(np.int32)
                packed = pa.array([x.tobytes() for x in found], pa.binary())
                for t in range(tables):
                    here = [pa.array(np.full(b.num_rows, t, np.int32)), pa.array(found[:, t]), packed]
                    yield pa.RecordBatch.from_arrays([*b.columns, *here], names=[*b.schema.names, "table", "address", "all"])

    return deal


def _together(ends: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring blocks with SMALL rows at most, or of one larger block,
    by where the blocks end."""
    start = last = 0
    for end in ends:
        if end - start > SMALL and last > start:
            yield start, last
            start = last
        last = end
    if last > start:
        yield start, last


def compare_blocks(rows: pa.RecordBatch, block: np.ndarray) -> pa.RecordBatch:
    """Links of each vector within its block, each link in one table only; ``block``
    numbers the blocks of the rows, whose vectors have one length."""
    x = _matrix(rows.column("vector"), rows.column("size")[0].as_py())
    key, copies, own, table, i, j = (np.array(rows.column(c)) for c in ("key", "copies", "own", "table", "i", "j"))
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    norm = np.sqrt((x * x).sum(axis=1))
    a, b = np.nonzero(np.triu(x @ x.T >= SIMILAR * norm[:, None] * norm[None, :], 1))
    # Those of one part meet in a block of their own.
    new = (block[a] == block[b]) & ((i[a] == j[a]) | (own[a] != own[b]))
    a, b = a[new], b[new]
    at = np.frombuffer(b"".join(rows.column("all").to_pylist()), np.int32).reshape(len(x), -1)
    new = np.ones(len(a), bool)
    for t in range(table.max()):
        new &= (at[a, t] != at[b, t]) | (t >= table[a])
    a, b = a[new], b[new]
    total = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    has = np.flatnonzero(total)
    a, b = np.searchsorted(has, a), np.searchsorted(has, b)
    linked = np.zeros((len(has), len(has)), bool)
    linked[a, b] = linked[b, a] = True
    root = has[local_roots(linked)]
    return pa.RecordBatch.from_arrays(
        [pa.array(key[has]), pa.array(key[root]), pa.array(total[has].astype(np.int64))], names=["key", "root", "links"]
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within all blocks; rows are sorted by block."""

    def whole(rows: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(np.append(starts, rows.num_rows))
        block = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.repeat(sizes > 1, sizes)
        rows, block = rows.filter(pa.array(shared)), block[shared]
        length = np.array(rows.column("size"))
        for part in np.split(np.arange(len(block)), np.flatnonzero(np.diff(length)) + 1):
            ends = (np.flatnonzero(np.diff(block[part], append=-1)) + 1).tolist()
            for a, b in _together(ends):
                yield compare_blocks(rows.slice(part[0] + a, b - a), block[part[0] + a : part[0] + b])

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        opens = np.ones(rows.num_rows, bool)
        opens[1:] = False
        for c in ("label", "size", "table", "address", "i", "j"):
            column = rows.column(c)
            opens[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(opens)
        yield from whole(rows.slice(0, starts[-1]), starts[:-1])
        rest = rows.slice(starts[-1])
    if rest is not None:
        yield from whole(rest, np.zeros(1, np.int64))


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked to it), ``component_id``
    (smallest vec_id that links lead to, its own included) and ``kept`` (whether
    that is its own), for each row.

    Vectors link when their labels are equal and their cosine is SIMILAR or
    more.  Rows without a label, and vectors that are null, zero, or hold a null
    or non-finite number, link with nothing, nor do vectors of different length.
    Equal vectors are compared once, whatever their number.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").alias("vector"))
    key = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))
    keyed = rows.withColumn("key", key)
    distinct = keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector"),
    )
    distinct = saved(distinct.withColumn("size", F.size("vector")), "vectors")
    tables, planes = table_shape(distinct.count())

    schema = ", ".join(f"{n} {t}" for n, t in distinct.drop("least").dtypes) + ", table int, address int, all binary"
    dealt = distinct.drop("least").mapInArrow(_deal(tables, planes), schema)
    address = ["label", "size", "table", "address"]
    parts = dealt.groupBy(address).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = parts.select(*address, F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    own = F.pmod("key", F.col("parts")).cast("int")
    dealt = dealt.join(parts, address).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "parts")
    block = [*address, "i", "j"]
    linked = dealt.repartition(*block).sortWithinPartitions(*block).mapInArrow(_compare, "key long, root long, links long")
    linked = saved(linked, "vector-links")

    roots = connected_components(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    groups = distinct.select("key", "least", "copies").join(roots.withColumnRenamed("node", "key"), "key", "left")
    groups = groups.withColumn("root", F.coalesce("root", "key"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    groups = groups.join(least, "root").join(links, "key", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    groups = groups.select("key", n_links.alias("n_links"), "component_id")
    found = keyed.select("vec_id", "key").join(groups, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(corpus_table(spark, tables_dir, "embeddings"))
