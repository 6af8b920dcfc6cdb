"""Reports over product views: distinct viewers, rankings, click roll-ups.

A view is a behaviour event whose action is exactly 'click' on a catalogued
product; shop filters apply to the product's shop.  Each report aggregates the
clicks first and joins the catalog afterwards: an event matches at most one
catalog row, so the result equals aggregating the views mart, but only the
per-product (or per product and minute) aggregates meet the catalog.  When the
catalog is too large to broadcast, the shuffle then moves those aggregates
instead of every click.  Clicks on other shops' products go before that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MICROS_PER_HOUR, as_utc, instant, minute_floor, utc_hour
from shoplens.operators.ranking import rank_within
from shoplens.operators.sales import for_shop
from shoplens.operators.staging import STAGE_BEHAVIOR_LOG_SQL, clicks

RANKING_COLUMNS = ["product_id", "name", "shop_id", "shop_name", "view_count"]


def _catalog(catalog: DataFrame, shop_id: int | None) -> DataFrame:
    labels = catalog.select(F.col("product_id").alias("button_product_id"), "name", "shop_id", "shop_name")
    return for_shop(labels, shop_id)


def _of_shop(rows: DataFrame, catalog: DataFrame, shop_id: int | None) -> DataFrame:
    if shop_id is None:
        return rows
    return rows.join(_catalog(catalog, shop_id).select("button_product_id"), "button_product_id", "left_semi")


def dated_clicks(behavior: DataFrame) -> DataFrame:
    return clicks(behavior).where(F.col("date").isNotNull())


def unique_viewers_per_minute(
    behavior: DataFrame, catalog: DataFrame, shop_id: int | None = None
) -> DataFrame:
    """button_product_id, minute, unique_users: exact distinct viewers."""
    per_minute = _of_shop(dated_clicks(behavior), catalog, shop_id).groupBy(
        "button_product_id", minute_floor("date").alias("minute")
    ).agg(F.count_distinct("user_author_id").alias("unique_users"))
    products = _catalog(catalog, shop_id).select("button_product_id")
    return per_minute.join(products, "button_product_id").select(
        "button_product_id", "minute", "unique_users"
    )


def unique_viewers_by_shop(behavior: DataFrame, catalog: DataFrame) -> DataFrame:
    per_minute = dated_clicks(behavior).groupBy(
        "button_product_id", minute_floor("date").alias("minute")
    ).agg(F.count_distinct("user_author_id").alias("unique_users"))
    shops = _catalog(catalog, None).select("button_product_id", "shop_id")
    return per_minute.join(shops, "button_product_id").select(
        "shop_id", "button_product_id", "minute", "unique_users"
    )


def unique_viewers_average(behavior: DataFrame, catalog: DataFrame, shop_id: int | None = None) -> DataFrame:
    per_minute = unique_viewers_per_minute(behavior, catalog, shop_id)
    return per_minute.agg(F.avg("unique_users").cast("double").alias("unique_users"))


def hourly_views(behavior: DataFrame) -> DataFrame:
    """button_product_id, date (the start of a UTC hour), view_count: clicks of any
    product, catalogued or not."""
    micros = F.unix_micros("date")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
    return dated_clicks(behavior).groupBy("button_product_id", hour.alias("date")).agg(F.count(F.lit(1)).alias("view_count"))


def counted_clicks(hourly: DataFrame) -> DataFrame:
    """Hourly counts in place of the events behind them, for the rankings by hour of
    day, by shop and of all time."""
    return hourly.withColumn("action", F.lit("click"))


def _ranking(click_rows: DataFrame, catalog: DataFrame, shop_id: int | None) -> DataFrame:
    views = F.sum("view_count") if "view_count" in click_rows.columns else F.count(F.lit(1))
    counted = _of_shop(click_rows, catalog, shop_id).groupBy("button_product_id").agg(views.alias("view_count"))
    labelled = counted.join(_catalog(catalog, shop_id), "button_product_id")
    return labelled.select(F.col("button_product_id").alias("product_id"), *RANKING_COLUMNS[1:])


def most_viewed_hour_of_day(
    behavior: DataFrame, catalog: DataFrame, as_of: datetime, shop_id: int | None = None
) -> DataFrame:
    """The dashboard's 'last hour': clicks in the same UTC clock hour as
    ``as_of`` on any date, counted per product, most viewed first."""
    rows = dated_clicks(behavior).where(utc_hour("date") == F.lit(as_utc(as_of).hour))
    return _ranking(rows, catalog, shop_id).orderBy(F.desc("view_count"), "product_id")


def most_viewed_trailing_hour(
    behavior: DataFrame, catalog: DataFrame, as_of: datetime, shop_id: int | None = None
) -> DataFrame:
    """Clicks with ``as_of - 1 hour < date <= as_of``, counted per product.
    The bounds are plain comparisons, so they reach the scan as a range."""
    end = instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(MICROS_PER_HOUR))
    rows = clicks(behavior).where((F.col("date") > start) & (F.col("date") <= end))
    return _ranking(rows, catalog, shop_id).orderBy(F.desc("view_count"), "product_id")


def most_viewed_by_shop(
    behavior: DataFrame, catalog: DataFrame, as_of: datetime, k: int | None = None
) -> DataFrame:
    """Each shop's hour-of-day ranking, ranks 1, 2, 3 ... without ties; a shop
    with many products is ranked by many tasks (:func:`rank_within`)."""
    rows = dated_clicks(behavior).where(utc_hour("date") == F.lit(as_utc(as_of).hour))
    ranked = rank_within(_ranking(rows, catalog, None), "shop_id", [F.desc("view_count"), F.col("product_id")])
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(k))
    return ranked.select("shop_id", "rank", "product_id", "name", "shop_name", "view_count")


def most_viewed_all_time(behavior: DataFrame, catalog: DataFrame, shop_id: int | None = None) -> DataFrame:
    """Ranking over every click, null dates included."""
    return (
        _ranking(clicks(behavior), catalog, shop_id)
        .select("product_id", "name", "shop_name", "view_count")
        .orderBy(F.desc("view_count"), "product_id")
    )


def view_count_rollup(behavior: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click counts per (product, minute) and per product (minute null), in one
    aggregation over a ``rollup``; the grand total is dropped."""
    rows = dated_clicks(behavior).select("button_product_id", minute_floor("date").alias("minute"))
    rolled = rows.rollup("button_product_id", "minute").agg(
        F.count(F.lit(1)).alias("view_count"), F.grouping_id().alias("_level")
    )
    products = _catalog(catalog, None).select("button_product_id")
    return (
        rolled.where(F.col("_level") < 3)
        .join(products, "button_product_id")
        .select("button_product_id", "minute", "view_count")
    )
# DuckDB statements used to check the Spark jobs (default parameters).
def _sql():
    from shoplens.operators.marts import VIEWS_MART_SQL

    dated = f"SELECT * FROM ({VIEWS_MART_SQL}) WHERE action = 'click' AND date IS NOT NULL"
    per_minute = f"""
SELECT button_product_id, date_trunc('minute', date) AS minute,
       count(DISTINCT user_author_id) AS unique_users
FROM ({dated}) GROUP BY 1, 2
"""
    average = f"SELECT CAST(avg(unique_users) AS DOUBLE) AS unique_users FROM ({per_minute})"
    by_shop = f"""
SELECT shop_id, button_product_id, date_trunc('minute', date) AS minute,
       count(DISTINCT user_author_id) AS unique_users
FROM ({dated}) GROUP BY 1, 2, 3
"""
    hour = f"""
SELECT button_product_id AS product_id, name, shop_id, shop_name, count(*) AS view_count
FROM ({dated}) WHERE extract(hour FROM timezone('UTC', date)) = 23 GROUP BY 1, 2, 3, 4
"""
    trailing = f"""
SELECT button_product_id AS product_id, name, shop_id, shop_name, count(*) AS view_count
FROM ({VIEWS_MART_SQL}) WHERE action = 'click'
  AND date > TIMESTAMPTZ '2024-03-31 22:59:59+00' AND date <= TIMESTAMPTZ '2024-03-31 23:59:59+00'
GROUP BY 1, 2, 3, 4
"""
    ranked = f"""
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY view_count DESC, product_id) AS rank,
       product_id, name, shop_name, view_count
FROM ({hour})
"""
    all_time = f"""
SELECT button_product_id AS product_id, name, shop_name, count(*) AS view_count
FROM ({VIEWS_MART_SQL}) WHERE action = 'click' GROUP BY 1, 2, 3
"""
    rollup = f"""
SELECT button_product_id, date_trunc('minute', date) AS minute, count(*) AS view_count
FROM ({dated}) GROUP BY 1, 2
UNION ALL
SELECT button_product_id, NULL AS minute, count(*) FROM ({dated}) GROUP BY 1
"""
    hourly = f"""
SELECT button_product_id, date_trunc('hour', date) AS date, count(*) AS view_count
FROM ({STAGE_BEHAVIOR_LOG_SQL}) WHERE action = 'click' GROUP BY 1, 2
"""
    return per_minute, average, by_shop, hour, trailing, ranked, all_time, rollup, hourly


(
    UNIQUE_VIEWERS_PER_MINUTE_SQL,
    UNIQUE_VIEWERS_AVERAGE_SQL,
    UNIQUE_VIEWERS_BY_SHOP_SQL,
    MOST_VIEWED_HOUR_OF_DAY_SQL,
    MOST_VIEWED_TRAILING_HOUR_SQL,
    MOST_VIEWED_BY_SHOP_SQL,
    MOST_VIEWED_ALL_TIME_SQL,
    VIEW_COUNT_ROLLUP_SQL,
    HOURLY_VIEW_COUNTS_SQL,
) = _sql()
