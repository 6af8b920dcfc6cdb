"""The extractor: copy new rows of the operational tables into staging.

Each staged table is a Parquet dataset with one folder per load, named by the id
it starts after (``load=<after>``).  A run:

1. takes its lower bound from the cursor stored by the last finished load (or
   the given cursor when that is higher, or the table is new);
2. fixes its upper bound, the source's largest id, *before* reading rows, so
   rows committed during the run wait for the next one;
3. writes ``after < id <= upto`` to the load's folder, then stores ``upto`` as
   the new cursor, in one file.

A rerun over an unchanged source finds no new id and writes nothing.  Readers
skip ids above the cursor, so a load that died half-way stays unseen, and the
repeat, which starts after the same id, overwrites its folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import Lake, read_or_none
from shoplens.operators.staging import STAGED_COLUMNS, high_water_mark, id_range, row_count
from shoplens.sources.tables import OPERATIONAL_TABLES, TABLE_COLUMNS, Tables


def stored_cursor(spark: SparkSession, lake: Lake, table: str) -> int | None:
    """The largest id staged by a finished load, or None before the first."""
    cursors = read_or_none(spark, lake.path("cursors", table))
    return None if cursors is None else cursors.agg(F.max("upto")).first()[0]


def read_staged(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """The staged copy of ``table``; empty when nothing was staged yet."""
    cursor = stored_cursor(spark, lake, table)
    if cursor is None:
        return _empty(spark, table)
    rows = spark.read.parquet(lake.staging(table)).select(STAGED_COLUMNS[table])
    return rows.where(F.col("id") <= F.lit(cursor))


def _empty(spark: SparkSession, table: str) -> DataFrame:
    types = dict(TABLE_COLUMNS[table])
    ddl = ", ".join(f"{c} {types[c]}" for c in STAGED_COLUMNS[table])
    return spark.createDataFrame([], ddl)


def replicate(
    spark: SparkSession, source: DataFrame, table: str, lake: Lake, cursor: int = 0
) -> tuple[DataFrame, int]:
    """Append the rows of ``source`` above the cursor to the staged table.

    Returns the appended rows (read back from storage) and the next cursor.
    """
    stored = stored_cursor(spark, lake, table)
    after = cursor if stored is None else max(cursor, stored)
    upto = source.where(F.col("id") > F.lit(after)).agg(F.max("id")).first()[0]
    if upto is None:
        return _empty(spark, table), after
    folder = f"{lake.staging(table)}/load={after:020d}"
    id_range(source, after, upto).select(STAGED_COLUMNS[table]).write.mode("overwrite").parquet(folder)
    spark.range(1).select(F.lit(upto).alias("upto")).coalesce(1).write.mode("append").parquet(lake.path("cursors", table))
    return spark.read.parquet(folder), upto


def replicate_table(
    spark: SparkSession, tables_dir: str, table: str, cursor: int = 0, lake: Lake | None = None
) -> DataFrame:
    """One extractor run for ``table`` into a (by default new) staging area."""
    lake = lake or Lake.fresh(spark, f"replicate_{table}")
    appended, _ = replicate(spark, Tables(spark, tables_dir)(table), table, lake, cursor)
    return appended


def replicate_order_data(
    spark: SparkSession, tables_dir: str, cursor: int = 0, lake: Lake | None = None
) -> DataFrame:
    """Stage order rows above the cursor (analytic columns only)."""
    return replicate_table(spark, tables_dir, "order_data", cursor, lake)


def replicate_product_data(
    spark: SparkSession, tables_dir: str, cursor: int = 0, lake: Lake | None = None
) -> DataFrame:
    """Stage listing rows above the cursor (no image or description)."""
    return replicate_table(spark, tables_dir, "product_data", cursor, lake)


def replicate_stock_data(
    spark: SparkSession, tables_dir: str, cursor: int = 0, lake: Lake | None = None
) -> DataFrame:
    """Stage stock rows above the cursor."""
    return replicate_table(spark, tables_dir, "stock_data", cursor, lake)


def replicate_shop_data(
    spark: SparkSession, tables_dir: str, cursor: int = 0, lake: Lake | None = None
) -> DataFrame:
    """Stage shop rows above the cursor."""
    return replicate_table(spark, tables_dir, "shop_data", cursor, lake)


def replicate_consumer_data(
    spark: SparkSession, tables_dir: str, cursor: int = 0, lake: Lake | None = None
) -> DataFrame:
    """Stage consumer keys above the cursor (no personal data)."""
    return replicate_table(spark, tables_dir, "consumer_data", cursor, lake)


def replicate_all_sources(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """One extractor cycle over the five operational tables, each with its own
    cursor.  Returns table_name, appended_rows and next_cursor per table."""
    lake = lake or Lake.fresh(spark, "replicate_all")
    t = Tables(spark, tables_dir)
    parts = []
    for table in OPERATIONAL_TABLES:
        appended, nxt = replicate(spark, t(table), table, lake)
        parts.append(
            row_count(appended).select(
                F.lit(table).alias("table_name"),
                F.col("row_count").alias("appended_rows"),
                F.lit(nxt).cast("bigint").alias("next_cursor"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def staging_high_water_marks(
    spark: SparkSession, tables_dir: str, previous: dict[str, int] | None = None
) -> DataFrame:
    """table_name, max_id: the replication cursor of each operational table."""
    previous = previous or {}
    t = Tables(spark, tables_dir)
    parts = [
        high_water_mark(t(table), previous.get(table, 0)).select(
            F.lit(table).alias("table_name"), F.col("max_id").cast("bigint")
        )
        for table in OPERATIONAL_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


#: Every input table, in the order the refresh jobs check them.
COUNTED_TABLES = (
    "order_data",
    "product_data",
    "stock_data",
    "shop_data",
    "consumer_data",
    "behavior_lines",
    "behavior_messages",
    "purchase_messages",
    "app_log_lines",
)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """table_name, row_count of every input table."""
    t = Tables(spark, tables_dir)
    parts = [
        row_count(t(table)).select(F.lit(table).alias("table_name"), F.col("row_count"))
        for table in COUNTED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
