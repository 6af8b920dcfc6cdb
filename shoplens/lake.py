"""Storage layout of a shoplens deployment.

A :class:`Lake` is a root folder on shared storage holding every table the
jobs write:

* ``staging/<table>``     replicated operational tables and intake tables
  (parsed rows, and the quarantine as the ``outcome=rejected`` partition)
* ``processed/<mart>``    pre-joined marts, the inputs of the reports
* ``outbox/<name>``       encoded messages (coupons, purchase feed)
* ``exports/<name>``      CSV report exports
* ``checkpoints/<name>``  Structured Streaming checkpoints

The root is normally the shared folder the cluster names in
``spark.checkpoint.dir``; it must be visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the
    context's checkpoint folder.  A session on one machine may also use its SQL
    warehouse folder; on a cluster that could be a folder others don't see."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class Lake:
    """Paths of the tables one deployment reads and writes."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def in_session(cls, spark: SparkSession, scope: str) -> "Lake":
        """A lake named ``scope`` under the session's shared folder."""
        return cls(f"{shared_root(spark)}/shoplens/{scope}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Lake":
        """A new, empty lake for one run of a job (no state from earlier runs)."""
        return cls.in_session(spark, f"{label}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging(self, name: str) -> str:
        return self.path("staging", name)

    def processed(self, name: str) -> str:
        return self.path("processed", name)

    def outbox(self, name: str) -> str:
        return self.path("outbox", name)

    def export(self, name: str) -> str:
        return self.path("exports", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def overwrite_batch(df: DataFrame, root: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Idempotent per-batch write: a replay of ``batch_id`` replaces its folder."""
    writer = df.write.mode("overwrite")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(batch_folder(root, batch_id))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table.

    Reading the table back cuts the lineage, so later actions do not recompute
    the joins that produced it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
