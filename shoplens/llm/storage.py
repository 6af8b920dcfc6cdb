"""Tables that the corpus operators read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.lake import Lake, materialize


#: Texts are long, so Spark hands fewer rows at a time to Python than by default.
BATCH_ROWS = 1000


def _short_batches(spark: SparkSession) -> None:
    """Bound the memory of tasks that run Python; results don't depend on it."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of corpus tables."""
    _short_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the written table.

    Later steps read the files, so a lost executor costs no earlier work, and
    what follows several times is computed once.
    """
    _short_batches(df.sparkSession)
    return materialize(df, Lake.fresh(df.sparkSession, "corpus").path(name))
