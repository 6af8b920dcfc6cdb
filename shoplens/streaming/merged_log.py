"""What micro-batches wrote, merged as they pile up.

Each batch writes a folder of its own, which a replayed batch replaces.  Every RUNS
batches their folders are merged into one of the next level, RUNS of those into one of
the level above, and so on.  Readers take the largest merged folders that cover all
batches, fewer than RUNS of each level, so a reader opens few folders however long a
stream has run, and a row is written again once for each level.  Merged folders are
complete before the batch behind them appears.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import read_or_none

RUNS = 16
#: Stored rows that one task merges, where a reader has them dealt by a key.
TASK_ROWS = 50_000


def newest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge updates of rows with these keys: the latest stands."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "version")]
        latest = F.max_by(F.struct(*values), "version").alias("latest")
        return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")

    return merge


def added(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge numbers of rows with these keys: they add up."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "version")]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])

    return merge


def distinct(rows: DataFrame) -> DataFrame:
    """Merge rows that are stored once however often they come."""
    return rows.drop("version").distinct()


class MergedLog:
    """A log below ``root``.  ``merge`` gets rows with the columns of ``schema`` and
    ``version``, greater in later batches, and returns what stands of them."""

    def __init__(self, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.root, self.schema, self.merge = root, schema, merge

    def _path(self, level: int, run: int) -> str:
        return f"{self.root}/level={level}/run={run:012d}"

    def _merged(self, spark: SparkSession, runs: list[tuple[int, int]], by: str | None = None) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, level int, run bigint").option("basePath", self.root)
        rows = reader.parquet(*[self._path(*r) for r in runs])
        if by is not None:
            rows = rows.repartition(max(1, -(-rows.count() // TASK_ROWS)), by)
        upto = (F.col("run") + 1) * F.pow(F.lit(RUNS), F.col("level"))
        merged = self.merge(rows.withColumn("version", upto.cast("long")).drop("level", "run"))
        return merged.select(spark.createDataFrame([], self.schema).columns)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        level = 1
        while batch_id and batch_id % RUNS**level == 0:
            end = batch_id // RUNS ** (level - 1)
            runs = [(level - 1, run) for run in range(end - RUNS, end)]
            merged = self._merged(rows.sparkSession, runs)
            merged.write.mode("overwrite").parquet(self._path(level, end // RUNS - 1))
            level += 1
        rows.write.mode("overwrite").parquet(self._path(0, batch_id))

    def read(self, spark: SparkSession, upto: int | None = None, by: str | None = None) -> DataFrame:
        """What stands of all batches so far, or of those up to ``upto``.  With ``by``, a
        merge key, rows are dealt by it to as many tasks as their number needs, for a
        reader that makes many rows of each."""
        stored = read_or_none(spark, f"{self.root}/level=0", self.schema)
        batches = [] if stored is None else re.findall(r"/level=0/run=(\d+)/", "\n".join(stored.inputFiles()))
        if not batches:
            return spark.createDataFrame([], self.schema)
        last = max(map(int, batches)) if upto is None else upto
        runs, level, end = [(0, last)], 0, last
        while end:
            runs += [(level, run) for run in range(end - end % RUNS, end)]
            level, end = level + 1, end // RUNS
        return self._merged(spark, runs, by)
