"""Operational tables over JDBC.

A plain ``spark.read.jdbc(url, table)`` reads through one connection in one
task.  These readers split the read on the serial ``id`` column into
``num_partitions`` ranges, so each executor pulls its own slice, and push the
replication cursor (``after < id <= upto``) into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              id_column: str = "id") -> tuple[int | None, int | None]:
    """Smallest and largest id, computed by the database."""
    column = f'"{id_column}"'
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (None, None) if row is None else (row[0], row[1])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    id_column: str = "id",
    num_partitions: int = 8,
    after: int | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Partitioned read of ``table``; with ``after``/``upto`` only that id range
    is fetched (both bounds are pushed down as a WHERE clause)."""
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, props, id_column)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    lo = max(lo, after + 1) if after is not None else lo
    hi = min(hi, upto) if upto is not None else hi
    if lo > hi:
        df = spark.read.jdbc(url, table, properties=props)
        return df.where(F.lit(False))
    df = spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
    if after is not None:
        df = df.where(F.col(id_column) > F.lit(after))
    if upto is not None:
        df = df.where(F.col(id_column) <= F.lit(upto))
    return df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None) -> None:
    """Append ``df`` to ``table``, creating it if absent."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
