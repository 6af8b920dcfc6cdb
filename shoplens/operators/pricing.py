"""Price monitor: sales priced well below their product's recent mean.

The mean is per product over every kept sale of every shop, unweighted and
including the sale itself.  It is computed as a grouped (partial) aggregate
and joined back, rather than as a window, so a hot product's sales are
summed map-side instead of being buffered in one window partition.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import utc_midnight

MONITOR_COLUMNS = [
    "id",
    "product_id",
    "name",
    "shop_name",
    "purchase_date",
    "price",
    "mean_price",
    "discount",
]


def months_before(day: date, months: int) -> date:
    """``day`` shifted back by calendar months, clamped to the month's end."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


def _below_mean(history: DataFrame, as_of: date, months: int, pct: float) -> DataFrame:
    cutoff = utc_midnight(months_before(as_of, months))
    kept = history.where((F.col("purchase_date") > cutoff) & F.col("price").isNotNull())
    stats = kept.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s")
    )
    joined = kept.join(stats, "product_id")
    n = F.col("_n").cast("decimal(38,0)")
    s = F.col("_s").cast("decimal(38,0)")
    price = F.col("price").cast("decimal(38,0)")
    factor = F.lit(100 - pct).cast("decimal(38,10)")
    below = price * n * F.lit(100) < s * factor
    return joined.where(below)


def price_monitor(history: DataFrame, as_of: date, months: int = 24, pct: float = 0) -> DataFrame:
    """Sales more than ``pct`` percent below their product's mean price over
    the ``months`` calendar months before ``as_of`` (no upper bound), deepest
    discount first."""
    rows = _below_mean(history, as_of, months, pct)
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    return (
        rows.select(
            "id",
            "product_id",
            "name",
            "shop_name",
            "purchase_date",
            F.col("price").cast("double").alias("price"),
            mean.alias("mean_price"),
            (mean - F.col("price").cast("double")).alias("discount"),
        )
        .orderBy(F.desc("discount"))
    )


def price_monitor_top_deals(
    history: DataFrame, as_of: date, months: int = 24, pct: float = 0, k: int = 10
) -> DataFrame:
    """The ``k`` deepest discounts, ranked 1..k; equal discounts by id.

    Discounts (s - price * n) / n are compared exactly: by their whole part, then
    by the remainder over n as a decimal.  ``limit`` after ``orderBy``
    plans as a per-partition top-k merged once.
    """
    rows = _below_mean(history, as_of, months, pct)
    over = F.col("_s") - F.col("price") * F.col("_n")
    part = (over % F.col("_n")).cast("decimal(19,0)") / F.col("_n").cast("decimal(19,0)")
    exact = F.struct(F.call_function("div", over, F.col("_n")).alias("whole"), part.alias("part"))
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    top = (
        rows.select(
            "id",
            "product_id",
            "name",
            "shop_name",
            "purchase_date",
            F.col("price").cast("double").alias("price"),
            mean.alias("mean_price"),
            (mean - F.col("price").cast("double")).alias("discount"),
            exact.alias("_key"),
        )
        .orderBy(F.desc("_key"), F.asc("id"))
        .limit(k)
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("_key"), F.asc("id"))).cast("bigint")
    )
    return ranked.select("rank", *MONITOR_COLUMNS).orderBy("rank")


# DuckDB statements used to check the Spark jobs (as_of 2024-04-01, 24 months,
# 0 percent, top 10).
def _sql():
    from shoplens.operators.marts import PRICE_HISTORY_MART_SQL

    kept = f"""
SELECT *, count(*) OVER (PARTITION BY product_id) AS n, sum(price) OVER (PARTITION BY product_id) AS s
FROM ({PRICE_HISTORY_MART_SQL})
WHERE purchase_date > TIMESTAMPTZ '2022-04-01 00:00:00+00' AND price IS NOT NULL
"""
    monitor = f"""
SELECT id, product_id, name, shop_name, purchase_date, CAST(price AS DOUBLE) AS price,
       CAST(s AS DOUBLE) / n AS mean_price, CAST(s AS DOUBLE) / n - price AS discount
FROM ({kept}) WHERE CAST(price AS HUGEINT) * n * 100 < CAST(s AS HUGEINT) * 100
"""
    top = f"""
SELECT row_number() OVER (ORDER BY CAST(s - price * n AS DOUBLE) / n DESC, id) AS rank,
       id, product_id, name, shop_name, purchase_date, CAST(price AS DOUBLE) AS price,
       CAST(s AS DOUBLE) / n AS mean_price, CAST(s AS DOUBLE) / n - price AS discount
FROM ({kept}) WHERE CAST(price AS HUGEINT) * n * 100 < CAST(s AS HUGEINT) * 100
ORDER BY rank LIMIT 10
"""
    return monitor, top


PRICE_MONITOR_SQL, PRICE_MONITOR_TOP_DEALS_SQL = _sql()
