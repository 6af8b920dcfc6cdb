"""Units and revenue per minute, per shop and on average.

Series are sparse: a minute appears only when it holds an order, and averages
run over those minutes only.  Series are returned unordered; charts order
them with :func:`sort_by_minute`.  Sums are partial-aggregated map-side, so a
shuffle carries one row per (partition, minute) whatever the order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import minute_floor


def for_shop(df: DataFrame, shop_id: int | None) -> DataFrame:
    """Rows of one shop, or all rows when ``shop_id`` is None (0 is a shop)."""
    return df if shop_id is None else df.where(F.col("shop_id") == F.lit(shop_id))


def line_revenue() -> Column:
    """Quantity times price, null unless both are present."""
    return F.col("quantity") * F.col("price")


def _per_minute(sales: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    dated = sales.where(F.col("purchase_date").isNotNull())
    return dated.groupBy(*keys, minute_floor("purchase_date").alias("minute")).agg(
        F.sum(value).alias(name)
    )


def units_per_minute(sales: DataFrame, shop_id: int | None = None) -> DataFrame:
    """minute, quantity: units bought in each UTC minute with orders."""
    return _per_minute(for_shop(sales, shop_id), [], F.col("quantity"), "quantity")


def revenue_per_minute(sales: DataFrame, shop_id: int | None = None) -> DataFrame:
    """minute, revenue_per_minute: quantity times price summed per minute."""
    return _per_minute(for_shop(sales, shop_id), [], line_revenue(), "revenue_per_minute")


def revenue_price_as_total(sales: DataFrame, shop_id: int | None = None) -> DataFrame:
    """minute, revenue: the line price taken as the line total."""
    return _per_minute(for_shop(sales, shop_id), [], F.col("price"), "revenue")


def units_per_minute_by_shop(sales: DataFrame) -> DataFrame:
    return _per_minute(sales, ["shop_id"], F.col("quantity"), "quantity")


def revenue_per_minute_by_shop(sales: DataFrame) -> DataFrame:
    return _per_minute(sales, ["shop_id"], line_revenue(), "revenue_per_minute")


def sort_by_minute(series: DataFrame) -> DataFrame:
    """A series in time order, for charts.  Series functions leave rows
    unordered, so a job that only aggregates them never pays for a sort."""
    return series.orderBy("minute")


def series_average(series: DataFrame, column: str) -> DataFrame:
    """One row: the mean of ``column`` over the series' rows (null if none)."""
    return series.agg(F.avg(F.col(column)).cast("double").alias(column))


def units_per_minute_average(sales: DataFrame, shop_id: int | None = None) -> DataFrame:
    return series_average(units_per_minute(sales, shop_id), "quantity")


def revenue_per_minute_average(sales: DataFrame, shop_id: int | None = None) -> DataFrame:
    return series_average(revenue_per_minute(sales, shop_id), "revenue_per_minute")


SALES_MART_SQL = """
SELECT id, user_id, product_id, quantity, purchase_date, shop_id, price FROM order_data
WHERE shop_id IN (SELECT shop_id FROM shop_data WHERE shop_id IS NOT NULL)
"""

UNITS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', purchase_date) AS minute, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({SALES_MART_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1
"""

UNITS_PER_MINUTE_AVERAGE_SQL = f"""
SELECT CAST(avg(quantity) AS DOUBLE) AS quantity FROM ({UNITS_PER_MINUTE_SQL})
"""

REVENUE_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', purchase_date) AS minute,
       CAST(sum(quantity * price) AS BIGINT) AS revenue_per_minute
FROM ({SALES_MART_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1
"""

REVENUE_PER_MINUTE_AVERAGE_SQL = f"""
SELECT CAST(avg(revenue_per_minute) AS DOUBLE) AS revenue_per_minute FROM ({REVENUE_PER_MINUTE_SQL})
"""

REVENUE_PRICE_AS_TOTAL_SQL = f"""
SELECT date_trunc('minute', purchase_date) AS minute, CAST(sum(price) AS BIGINT) AS revenue
FROM ({SALES_MART_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1
"""

UNITS_PER_MINUTE_BY_SHOP_SQL = f"""
SELECT shop_id, date_trunc('minute', purchase_date) AS minute, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({SALES_MART_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1, 2
"""

REVENUE_PER_MINUTE_BY_SHOP_SQL = f"""
SELECT shop_id, date_trunc('minute', purchase_date) AS minute,
       CAST(sum(quantity * price) AS BIGINT) AS revenue_per_minute
FROM ({SALES_MART_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1, 2
"""
