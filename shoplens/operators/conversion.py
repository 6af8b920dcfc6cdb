"""Views before a purchase: the groups behind the dashboard's median.

A pair is a click and a later-minute purchase of the same product by the same
user.  The counts are computed without materialising pairs: clicks and orders
are first counted per (user, product, minute); a running sum of clicks over
strictly earlier minutes, times the minute's order count, is the number of
pairs of each purchase minute.  Rows per key are bounded by distinct minutes,
so a hot user or product never puts its raw events in one window frame.  Most
viewers of a product never buy it; their clicks go before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import minute_floor
from shoplens.operators.sales import for_shop
from shoplens.operators.marts import VIEW_PURCHASE_MART_SQL
from shoplens.operators.staging import STAGE_BEHAVIOR_LOG_SQL, clicks


def _minute_counts(behavior: DataFrame, orders: DataFrame, by_shop: bool) -> DataFrame:
    buys = orders.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("purchase_date").isNotNull()
    )
    pairs = buys.select(F.col("user_id").alias("user_author_id"), F.col("product_id").alias("button_product_id"))
    views = (
        clicks(behavior)
        .where(F.col("date").isNotNull())
        .join(pairs.distinct(), ["user_author_id", "button_product_id"], "left_semi")
        .groupBy(
            F.col("user_author_id").alias("user"),
            F.col("button_product_id").alias("product"),
            minute_floor("date").alias("minute"),
        )
        .agg(F.count(F.lit(1)).alias("n_views"))
        .select("user", "product", "minute", "n_views", F.lit(0).cast("bigint").alias("n_orders"),
                F.lit(None).cast("bigint").alias("shop_id"))
    )
    keys = [
        F.col("user_id").alias("user"),
        F.col("product_id").alias("product"),
        minute_floor("purchase_date").alias("minute"),
    ]
    if by_shop:
        buys = buys.where(F.col("shop_id").isNotNull())
        keys.append(F.col("shop_id"))
    bought = buys.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_orders"))
    if not by_shop:
        bought = bought.withColumn("shop_id", F.lit(None).cast("bigint"))
    bought = bought.select(
        "user", "product", "minute", F.lit(0).cast("bigint").alias("n_views"), "n_orders", "shop_id"
    )
    return views.unionByName(bought)


def _views_before(behavior: DataFrame, orders: DataFrame, by_shop: bool) -> DataFrame:
    events = _minute_counts(behavior, orders, by_shop).withColumn(
        "_t", F.unix_micros("minute")
    )
    earlier = (
        Window.partitionBy("user", "product")
        .orderBy("_t")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior = F.coalesce(F.sum("n_views").over(earlier), F.lit(0))
    counted = events.withColumn("_prior", prior).where(F.col("n_orders") > 0)
    return counted.select(
        "shop_id",
        F.col("user").alias("user_author_id"),
        F.col("product").alias("product_id"),
        F.col("minute").alias("purchase_minute"),
        (F.col("_prior") * F.col("n_orders")).cast("bigint").alias("views"),
    ).where(F.col("views") > 0)


def views_before_purchase_counts(
    behavior: DataFrame, orders: DataFrame, shop_id: int | None = None
) -> DataFrame:
    """user_author_id, product_id, purchase_minute, views: pairs per purchase
    minute; with ``shop_id`` only orders of that shop count."""
    counted = _views_before(behavior, for_shop(orders, shop_id), by_shop=False)
    return counted.select("user_author_id", "product_id", "purchase_minute", "views")


def views_before_purchase_by_shop(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """As :func:`views_before_purchase_counts`, once per order shop."""
    return _views_before(behavior, orders, by_shop=True)


def lower_median(column: str):
    """The observed value at position ceil(n/2) of the sorted values."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def median_views_before_purchase(
    behavior: DataFrame, orders: DataFrame, shop_id: int | None = None
) -> DataFrame:
    """One row: the lower median of the counts, 0.0 when there is no group."""
    counts = views_before_purchase_counts(behavior, orders, shop_id)
    return counts.agg(F.coalesce(lower_median("views").cast("double"), F.lit(0.0)).alias("median_views"))


def approx_median_views_before_purchase(
    behavior: DataFrame, orders: DataFrame, shop_id: int | None = None, accuracy: int = 100
) -> DataFrame:
    """One row: a median within 1/accuracy of rank (0.01 by default), from a
    mergeable quantile sketch; 0.0 when there is no group."""
    counts = views_before_purchase_counts(behavior, orders, shop_id)
    approx = F.percentile_approx("views", 0.5, accuracy)
    return counts.agg(F.coalesce(approx.cast("double"), F.lit(0.0)).alias("median_views"))


def median_views_by_shop(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """shop_id, median_views: the lower median per order shop."""
    counts = views_before_purchase_by_shop(behavior, orders)
    return counts.groupBy("shop_id").agg(lower_median("views").cast("double").alias("median_views"))


# DuckDB statements used to check the Spark jobs (default parameters).  They
# count pairs straight from the pair mart, the definition the Spark plan avoids.
def _sql():
    from shoplens.operators.marts import VIEW_PURCHASE_MART_SQL

    counts = f"""
SELECT user_author_id, product_id, date_trunc('minute', purchase_date) AS purchase_minute,
       count(*) AS views
FROM ({VIEW_PURCHASE_MART_SQL}) GROUP BY 1, 2, 3
"""
    median = f"""
SELECT coalesce(CAST(quantile_disc(views, 0.5) AS DOUBLE), 0.0) AS median_views FROM ({counts})
"""
    by_shop = f"""
SELECT shop_id, CAST(quantile_disc(views, 0.5) AS DOUBLE) AS median_views FROM (
  SELECT shop_id, user_author_id, product_id, date_trunc('minute', purchase_date) AS m, count(*) AS views
  FROM ({VIEW_PURCHASE_MART_SQL}) WHERE shop_id IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY 1
"""
    return counts, median, by_shop


VIEWS_BEFORE_PURCHASE_COUNTS_SQL, MEDIAN_VIEWS_BEFORE_PURCHASE_SQL, MEDIAN_VIEWS_BY_SHOP_SQL = _sql()


def product_conversion(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """product_id, viewers, buyers, converted, conversion_rate: distinct users
    who viewed, who bought, and who bought in a later minute than a view.

    Each user's events on a product shrink to their first view and last
    purchase before anything is joined, so no pairs are made."""
    viewed = clicks(behavior).select(
        F.col("button_product_id").alias("product_id"),
        F.col("user_author_id").alias("user"),
        minute_floor("date").alias("view"),
        F.lit(None).cast("timestamp").alias("buy"),
        F.lit(1).alias("saw"),
        F.lit(0).alias("bought"),
    )
    sold = orders.select(
        "product_id",
        F.col("user_id").alias("user"),
        F.lit(None).cast("timestamp").alias("view"),
        minute_floor("purchase_date").alias("buy"),
        F.lit(0).alias("saw"),
        F.lit(1).alias("bought"),
    )
    users = (
        viewed.unionByName(sold)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "user")
        .agg(F.min("view").alias("view"), F.max("buy").alias("buy"), F.max("saw").alias("saw"), F.max("bought").alias("bought"))
    )
    known = F.col("user").isNotNull()
    counted = users.groupBy("product_id").agg(
        F.count_if(known & (F.col("saw") == 1)).alias("viewers"),
        F.count_if(known & (F.col("bought") == 1)).alias("buyers"),
        F.count_if(known & (F.col("view") < F.col("buy"))).alias("converted"),
    )
    rate = F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers"))
    return counted.withColumn("conversion_rate", rate)


PRODUCT_CONVERSION_SQL = f"""
WITH views AS (
  SELECT button_product_id AS product_id, user_author_id AS user_id FROM ({STAGE_BEHAVIOR_LOG_SQL})
  WHERE action = 'click' AND button_product_id IS NOT NULL),
pairs AS (SELECT product_id, count(DISTINCT user_author_id) AS converted FROM ({VIEW_PURCHASE_MART_SQL}) GROUP BY 1),
v AS (SELECT product_id, count(DISTINCT user_id) AS viewers FROM views GROUP BY 1),
b AS (SELECT product_id, count(DISTINCT user_id) AS buyers FROM order_data WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, coalesce(viewers, 0) AS viewers, coalesce(buyers, 0) AS buyers,
       coalesce(converted, 0) AS converted,
       CASE WHEN viewers > 0 THEN coalesce(converted, 0) / viewers END AS conversion_rate
FROM v FULL JOIN b USING (product_id) LEFT JOIN pairs USING (product_id)
"""
