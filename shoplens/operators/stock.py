"""Units sold without stock.

Two readings of the same question: per order (each order compared with its
product's whole current stock) and cumulative (each product's total sales
compared with its stock, negative or missing stock counting as zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sales import for_shop


def _shortfalls(order_stock: DataFrame) -> DataFrame:
    short = F.col("quantity") - F.col("stock_quantity")
    return order_stock.where(
        F.col("quantity").isNotNull() & F.col("stock_quantity").isNotNull()
    ).withColumn("shortfall", short).where(F.col("shortfall") > 0)


def oversold_orders(order_stock: DataFrame, shop_id: int | None = None) -> DataFrame:
    """Orders exceeding their product's current stock, with the shortfall."""
    return _shortfalls(for_shop(order_stock, shop_id)).select(
        "id", "product_id", "shop_id", "quantity", "stock_quantity", "shortfall"
    )


def oversold_units(order_stock: DataFrame, shop_id: int | None = None) -> DataFrame:
    """One row: total_excess_sales, null when no order is short."""
    rows = _shortfalls(for_shop(order_stock, shop_id))
    return rows.agg(F.sum("shortfall").cast("bigint").alias("total_excess_sales"))


def oversold_units_by_shop(order_stock: DataFrame) -> DataFrame:
    rows = _shortfalls(order_stock.where(F.col("shop_id").isNotNull()))
    return rows.groupBy("shop_id").agg(F.sum("shortfall").cast("bigint").alias("total_excess_sales"))


def units_per_product(orders: DataFrame) -> DataFrame:
    """product_id, units: all orders, registered shop or not."""
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )


def sales_with_stock(orders: DataFrame, stock_current: DataFrame) -> DataFrame:
    """product_id, units, stock_quantity, excess = max(0, units - max(0, stock))."""
    stock = stock_current.select("product_id", F.col("quantity").alias("stock_quantity"))
    on_hand = F.greatest(F.coalesce(F.col("stock_quantity"), F.lit(0)), F.lit(0))
    return (
        units_per_product(orders)
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "units",
            "stock_quantity",
            F.greatest(F.col("units") - on_hand, F.lit(0)).cast("bigint").alias("excess"),
        )
    )


def oversold_cumulative(orders: DataFrame, stock_current: DataFrame) -> DataFrame:
    """One row: products_sold and excess_units over every sold product."""
    return sales_with_stock(orders, stock_current).agg(
        F.count(F.lit(1)).alias("products_sold"), F.sum("excess").cast("bigint").alias("excess_units")
    )


# DuckDB statements used to check the Spark jobs (default parameters).
def _sql():
    from shoplens.operators.dimensions import CURRENT_STOCK_SQL
    from shoplens.operators.marts import ORDER_STOCK_MART_SQL

    short = f"""
SELECT id, product_id, shop_id, quantity, stock_quantity, quantity - stock_quantity AS shortfall
FROM ({ORDER_STOCK_MART_SQL})
WHERE quantity IS NOT NULL AND stock_quantity IS NOT NULL AND quantity - stock_quantity > 0
"""
    units = f"SELECT CAST(sum(shortfall) AS BIGINT) AS total_excess_sales FROM ({short})"
    by_shop = f"""
SELECT shop_id, CAST(sum(shortfall) AS BIGINT) AS total_excess_sales FROM ({short})
WHERE shop_id IS NOT NULL GROUP BY 1
"""
    per_product = """
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM order_data
WHERE product_id IS NOT NULL GROUP BY 1
"""
    with_stock = f"""
SELECT u.product_id, u.units, s.quantity AS stock_quantity,
       CAST(greatest(u.units - greatest(coalesce(s.quantity, 0), 0), 0) AS BIGINT) AS excess
FROM ({per_product}) u LEFT JOIN ({CURRENT_STOCK_SQL}) s ON u.product_id = s.product_id
"""
    cumulative = f"""
SELECT count(*) AS products_sold, CAST(sum(excess) AS BIGINT) AS excess_units FROM ({with_stock})
"""
    return short, units, by_shop, per_product, with_stock, cumulative


(
    OVERSOLD_ORDERS_SQL,
    OVERSOLD_UNITS_SQL,
    OVERSOLD_UNITS_BY_SHOP_SQL,
    UNITS_PER_PRODUCT_SQL,
    SALES_WITH_STOCK_SQL,
    OVERSOLD_CUMULATIVE_SQL,
) = _sql()
