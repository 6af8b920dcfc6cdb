"""The marketplace's input tables and how to read them.

A table folder holds each table as ``<table>.parquet`` (a file or a folder of
part files) and/or as extracts named ``<table>_<part>.parquet`` that land over
time.  Batch readers read them all; streaming readers pick up each new one as
it lands.  Readers cast to the declared schema, so a job sees the same types
whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Declared columns of the nine input tables, in storage order.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "shop_data": [("id", "bigint"), ("shop_id", "bigint"), ("shop_name", "string")],
    "product_data": [
        ("id", "bigint"),
        ("product_id", "bigint"),
        ("name", "string"),
        ("image", "string"),
        ("price", "bigint"),
        ("description", "string"),
        ("shop_id", "bigint"),
    ],
    "stock_data": [
        ("id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("shop_id", "bigint"),
    ],
    "consumer_data": [
        ("id", "bigint"),
        ("user_id", "bigint"),
        ("name", "string"),
        ("surname", "string"),
        ("city", "string"),
        ("born_date", "timestamp"),
        ("register_date", "timestamp"),
    ],
    "order_data": [
        ("id", "bigint"),
        ("user_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("purchase_date", "timestamp"),
        ("payment_date", "timestamp"),
        ("shipping_date", "timestamp"),
        ("delivery_date", "timestamp"),
        ("shop_id", "bigint"),
        ("price", "bigint"),
    ],
    "behavior_lines": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
    "behavior_messages": [("received_at", "timestamp"), ("body", "string")],
    "purchase_messages": [("queue", "string"), ("published_at", "timestamp"), ("body", "string")],
    "app_log_lines": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
}

#: The five operational tables; each row carries a serial ``id``.
OPERATIONAL_TABLES = ("order_data", "product_data", "stock_data", "shop_data", "consumer_data")


def table_schema(name: str) -> str:
    """DDL schema string of table ``name``."""
    return ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name])


def table_files(name: str) -> str:
    """Glob of the files of table ``name`` inside a table folder."""
    return f"{name}{{,_*}}.parquet"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table_files(name)}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project and cast ``df`` to the declared columns of table ``name``."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in TABLE_COLUMNS[name]])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table, typed to its declared schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one input table: every new Parquet file of the table
    that lands in ``tables_dir``, or in a table's folder of part files there,
    becomes part of a micro-batch.  A file is read by few tasks, so the rows of
    batches with a bounded number of files are dealt to all cores."""
    reader = spark.readStream.schema(table_schema(name))
    if not max_files_per_trigger:
        return conform(reader.parquet(table_path(tables_dir, name)), name)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = conform(reader.parquet(table_path(tables_dir, name)), name)
    return rows.repartition(spark.sparkContext.defaultParallelism, *rows.columns)


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_table_stream(self.spark, self.tables_dir, name, max_files_per_trigger)
