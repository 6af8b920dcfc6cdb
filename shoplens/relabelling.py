"""Marts whose labels may change after their rows were written.

Rows are written in batches, labelled with the current shop, listing or stock level of
their keys.  Where a batch finds other labels than the one before, it writes the rows of
those keys again and notes the keys beside the mart.  Readers leave out rows that are
older than the last change of one of their keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import batch_folder, overwrite_batch, read_or_none


def differing(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Keys with a row in one table that the other lacks."""
    return now.subtract(before).unionByName(before.subtract(now)).select(key).distinct()


def _changes_path(root: str, key: str) -> str:
    return f"{root}_changed_{key}"


def with_changed_key(rows: DataFrame, changed: dict[str, DataFrame]) -> DataFrame:
    """The rows with a changed value in one of the key columns, each once."""
    found = rows.limit(0)
    for key, keys in changed.items():
        found = found.unionByName(rows.join(keys, key, "left_semi"))
        rows = rows.join(keys, key, "left_anti")
    return found


def write_batch(
    new: DataFrame, earlier: DataFrame, changed: dict[str, DataFrame], build: Callable[[DataFrame], DataFrame],
    root: str, batch_id: int,
) -> None:
    """Label and add ``new`` rows, and the ``earlier`` ones whose labels changed; the
    same ``batch_id`` again replaces the batch."""
    stored = {}
    for key, keys in changed.items():
        overwrite_batch(keys, _changes_path(root, key), batch_id)
        stored[key] = new.sparkSession.read.parquet(batch_folder(_changes_path(root, key), batch_id))
    overwrite_batch(build(new.unionByName(with_changed_key(earlier, stored))), root, batch_id)


def standing_rows(spark: SparkSession, root: str, keys: Iterable[str], last: int | None = None) -> DataFrame:
    """The mart's rows as of batch ``last``, by default the newest."""
    seen = F.lit(True) if last is None else F.col("batch") <= last
    rows = spark.read.parquet(root).where(seen)
    for key in keys:
        changes = read_or_none(spark, _changes_path(root, key))
        if changes is not None:
            changed = changes.where(seen).groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_changed"))
            outdated = (F.col(key) == F.col("_key")) & (F.col("batch") < F.col("_changed"))
            rows = rows.join(changed, outdated, "left_anti")
    return rows
