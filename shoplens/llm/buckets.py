"""Shuffle many small hash records as a few packed rows.

Operators on word windows handle one record for each word of the corpus.  Here
a task sends such records as packed arrays, one row for each bucket of hashes,
so that Spark moves and sorts thousands of records at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Records a task holds before it packs them.
FLUSH_RECORDS = 1_000_000
BUCKETS_PER_PARTITION = 8


def bucket_count(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, which bounds a bucket's size
    wherever the number of partitions suits the input."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(columns: Iterable[str]) -> str:
    return "bucket int, " + ", ".join(f"{c} binary" for c in columns)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of well mixed 64-bit hashes, from their upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def pack(
    chunks: Iterable[dict[str, np.ndarray]], buckets: int, keep_hash: bool = True
) -> Iterator[pa.RecordBatch]:
    """Pack records into rows of packed_schema.  The first array of each chunk
    holds the hashes that buckets are chosen by; equal ones meet in one bucket.
    Without ``keep_hash`` that array itself isn't sent."""
    held: list[dict[str, np.ndarray]] = []
    n = 0
    for chunk in chunks:
        held.append(chunk)
        n += len(next(iter(chunk.values())))
        if n >= FLUSH_RECORDS:
            yield _packed(held, buckets, keep_hash)
            held, n = [], 0
    if n:
        yield _packed(held, buckets, keep_hash)


def _packed(held: list[dict[str, np.ndarray]], buckets: int, keep_hash: bool) -> pa.RecordBatch:
    columns = {c: np.concatenate([h[c] for h in held]) for c in held[0]}
    key = next(iter(columns))
    bucket = bucket_of(columns[key].view(np.uint64), buckets)
    if not keep_hash:
        del columns[key]
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
    number, first = np.unique(bucket[order], return_index=True)
    cuts = np.append(first, len(order))
    arrays = [pa.array(number.astype(np.int32))]
    for values in columns.values():
        offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32).tobytes())
        data = pa.py_buffer(values[order].tobytes())
        arrays.append(pa.Array.from_buffers(pa.binary(), len(number), [None, offsets, data]))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def map_buckets(
    packed: DataFrame,
    types: dict[str, type],
    work: Callable[[int, dict[str, np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``work`` with each bucket's number and all its records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def whole() -> dict[str, np.ndarray]:
            return {c: np.frombuffer(b"".join(r[i] for r in held), t) for i, (c, t) in enumerate(types.items())}

        for batch in batches:
            columns = [batch.column(c) for c in types]
            for i, bucket in enumerate(batch.column("bucket").to_pylist()):
                if bucket != now and held:
                    yield from work(now, whole())
                    held = []
                now = bucket
                held.append([c[i].as_buffer() for c in columns])
        if held:
            yield from work(now, whole())

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)
