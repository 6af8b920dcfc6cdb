"""Current rows of the dimension tables.

Business keys repeat in the operational tables (a shop renamed, a product
listed again, stock counted again); the row with the highest serial ``id`` is
the current one.  ``max_by`` is a declarative aggregate, so the choice is made
map-side before the shuffle and a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the values of the row with the highest id."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("id"))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest.alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def current_shops(shop_data: DataFrame) -> DataFrame:
    """shop_id, id, shop_name of each shop's latest registration."""
    return latest_by_key(shop_data, "shop_id", ["id", "shop_name"])


def current_products(product_data: DataFrame) -> DataFrame:
    """product_id, id, name, price, shop_id of each product's latest listing."""
    return latest_by_key(product_data, "product_id", ["id", "name", "price", "shop_id"])


def current_stock(stock_data: DataFrame) -> DataFrame:
    """product_id, id, quantity, shop_id of each product's latest stock row."""
    return latest_by_key(stock_data, "product_id", ["id", "quantity", "shop_id"])


def shop_lookup(current: DataFrame, shop_name: str = "All") -> DataFrame:
    """Shops for the dashboard picker; a name other than 'All' resolves to the
    shops registered under exactly that name."""
    shops = current.select("shop_id", "shop_name")
    if shop_name == "All":
        return shops
    return shops.where(F.col("shop_name") == F.lit(shop_name))


CURRENT_SHOPS_SQL = """
SELECT shop_id, id, shop_name FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY id DESC) AS rn
  FROM shop_data WHERE shop_id IS NOT NULL) WHERE rn = 1
"""

CURRENT_PRODUCTS_SQL = """
SELECT product_id, id, name, price, shop_id FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id DESC) AS rn
  FROM product_data WHERE product_id IS NOT NULL) WHERE rn = 1
"""

CURRENT_STOCK_SQL = """
SELECT product_id, id, quantity, shop_id FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id DESC) AS rn
  FROM stock_data WHERE product_id IS NOT NULL) WHERE rn = 1
"""

SHOP_LOOKUP_SQL = """
SELECT shop_id, shop_name FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY id DESC) AS rn
  FROM shop_data WHERE shop_id IS NOT NULL) WHERE rn = 1
"""
