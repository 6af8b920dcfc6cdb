"""The staged behaviour table and replication of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGED_BEHAVIOR_COLUMNS = ["source", "user_author_id", "action", "button_product_id", "date"]


def stage_behavior_log(file_rows: DataFrame, webhook_rows: DataFrame) -> DataFrame:
    """File-borne and webhook-borne UI actions as one bag of events.

    Nothing is deduplicated: a click delivered by both paths appears twice,
    tagged with its ``source``.
    """
    files = file_rows.select(F.lit("file").alias("source"), *STAGED_BEHAVIOR_COLUMNS[1:])
    hooks = webhook_rows.select(F.lit("webhook").alias("source"), *STAGED_BEHAVIOR_COLUMNS[1:])
    return files.unionByName(hooks)


def clicks(behavior: DataFrame) -> DataFrame:
    """Product views: events whose action is exactly 'click'."""
    return behavior.where(F.col("action") == F.lit("click"))


#: Columns each operational table keeps in staging (personal data, product
#: text and fulfilment dates are never staged).
STAGED_COLUMNS: dict[str, list[str]] = {
    "order_data": ["id", "user_id", "product_id", "quantity", "purchase_date", "shop_id", "price"],
    "product_data": ["id", "product_id", "name", "price", "shop_id"],
    "stock_data": ["id", "product_id", "quantity", "shop_id"],
    "shop_data": ["id", "shop_id", "shop_name"],
    "consumer_data": ["id", "user_id"],
}


def id_range(df: DataFrame, after: int, upto: int) -> DataFrame:
    """Rows with ``after < id <= upto``; both bounds reach the Parquet scan."""
    return df.where((F.col("id") > F.lit(after)) & (F.col("id") <= F.lit(upto)))


def high_water_mark(df: DataFrame, previous: int = 0) -> DataFrame:
    """One row, ``max_id``: the largest id, or ``previous`` when there is none
    (never below ``previous``)."""
    return df.agg(F.greatest(F.coalesce(F.max("id"), F.lit(previous)), F.lit(previous)).alias("max_id"))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``, counting every row (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))



# DuckDB statements used to check the Spark jobs.
def _staged_behavior_sql() -> str:
    from shoplens.sources.log_lines import INGEST_BEHAVIOR_LOG_FILES_SQL
    from shoplens.sources.webhook import INGEST_BEHAVIOR_WEBHOOK_SQL

    return f"""
SELECT 'file' AS source, user_author_id, action, button_product_id, date
FROM ({INGEST_BEHAVIOR_LOG_FILES_SQL})
UNION ALL
SELECT 'webhook' AS source, user_author_id, action, button_product_id, date
FROM ({INGEST_BEHAVIOR_WEBHOOK_SQL})
"""


STAGE_BEHAVIOR_LOG_SQL = _staged_behavior_sql()

STAGING_HIGH_WATER_MARKS_SQL = """
SELECT 'order_data' AS table_name, coalesce(max(id), 0) AS max_id FROM order_data
UNION ALL SELECT 'product_data', coalesce(max(id), 0) FROM product_data
UNION ALL SELECT 'stock_data', coalesce(max(id), 0) FROM stock_data
UNION ALL SELECT 'shop_data', coalesce(max(id), 0) FROM shop_data
UNION ALL SELECT 'consumer_data', coalesce(max(id), 0) FROM consumer_data
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'order_data' AS table_name, count(*) AS row_count FROM order_data
UNION ALL SELECT 'product_data', count(*) FROM product_data
UNION ALL SELECT 'stock_data', count(*) FROM stock_data
UNION ALL SELECT 'shop_data', count(*) FROM shop_data
UNION ALL SELECT 'consumer_data', count(*) FROM consumer_data
UNION ALL SELECT 'behavior_lines', count(*) FROM behavior_lines
UNION ALL SELECT 'behavior_messages', count(*) FROM behavior_messages
UNION ALL SELECT 'purchase_messages', count(*) FROM purchase_messages
UNION ALL SELECT 'app_log_lines', count(*) FROM app_log_lines
"""

REPLICATE_ORDER_DATA_SQL = (
    "SELECT id, user_id, product_id, quantity, purchase_date, shop_id, price FROM order_data"
)
REPLICATE_PRODUCT_DATA_SQL = "SELECT id, product_id, name, price, shop_id FROM product_data"
REPLICATE_STOCK_DATA_SQL = "SELECT id, product_id, quantity, shop_id FROM stock_data"
REPLICATE_SHOP_DATA_SQL = "SELECT id, shop_id, shop_name FROM shop_data"
REPLICATE_CONSUMER_DATA_SQL = "SELECT id, user_id FROM consumer_data"
