"""Dense 1..n ranks within groups, without gathering a group in one task.

``row_number().over(Window.partitionBy(group)...)`` sorts each group inside one
task, so a group holding a third of all rows is ranked by one task.  Here the
rows are range-partitioned on (group, order) so a large group spreads over many
partitions; each row is tagged with its partition and its position inside it,
the tagged table is written to the shared folder (so every later use sees the same
partitioning), and a row's rank is its position plus the number of rows of its
group in earlier partitions, taken from a small per-(partition, group) count
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.lake import Lake, materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` plus ``name``: 1, 2, 3 ... within ``group`` by ``order`` (ties
    must already be broken by ``order``)."""
    sorted_rows = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    uid = F.monotonically_increasing_id()
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (uid - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)).alias("_pos"),
    )
    tagged = materialize(tagged, Lake.fresh(df.sparkSession, "ranking").path("rows"))
    counts = tagged.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    ranked = tagged.join(offsets, ["_part", group])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return ranked.withColumn(name, rank).drop("_part", "_pos", "_first", "_offset")
