"""Next week's sales of each product, set against its stock.

Last week's units are the best single guide to next week's, but part of them is luck: a
product that sold unusually much tends to fall back, one that sold little to catch up.
The forecast therefore moves last week's units towards the median product.  How far
depends on how much products differ beyond the luck of single days; and no product moves
further than luck alone could explain for the median one, so bestsellers stay bestsellers
(a limited-translation shrinkage estimate).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import instant

DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def last_week(orders: DataFrame, as_of: datetime) -> DataFrame:
    """product_id, units and noise for every product ordered before ``as_of``: the units
    of the seven days before it, and the variance that days like these give a week."""
    end = F.unix_micros(instant(as_of))
    sold = orders.where(F.col("product_id").isNotNull() & (F.col("purchase_date") < instant(as_of)))
    # Day 0 is the one just before as_of.
    sold = sold.withColumn("day", F.floor((end - 1 - F.unix_micros("purchase_date")) / F.lit(MICROS_PER_DAY)))
    days = [F.coalesce(F.sum(F.when(F.col("day") == d, F.col("quantity"))), F.lit(0)).alias(f"day{d}") for d in range(DAYS)]
    daily = sold.groupBy("product_id").agg(*days)
    units = sum((F.col(f"day{d}") for d in range(1, DAYS)), F.col("day0"))
    squares = sum(((F.col(f"day{d}") - units / DAYS) ** 2 for d in range(DAYS)), F.lit(0.0))
    return daily.select("product_id", units.cast("double").alias("units"), (squares * DAYS / (DAYS - 1)).alias("noise"))


def restock_forecast(orders: DataFrame, stock_current: DataFrame, as_of: datetime) -> DataFrame:
    """product_id, forecast_units, stock_quantity and restock_units, what is expected to
    sell beyond the stock; missing or negative stock counts as none."""
    week = last_week(orders, as_of)
    low, middle, high, noise, units = week.agg(
        *[F.coalesce(F.percentile("units", p), F.lit(0.0)) for p in (0.16, 0.5, 0.84)],
        F.coalesce(F.sum("noise"), F.lit(0.0)),
        F.coalesce(F.sum("units"), F.lit(0.0)),
    ).first()
    # Luck grows with sales: what it adds to the variance of the median product.
    luck = max(0.0, noise / units * middle) if units > 0 else 0.0
    spread = ((high - low) / 2) ** 2
    pull = min(1.0, luck / spread) if spread else 1.0
    move = F.greatest(F.lit(-(luck**0.5)), F.least(F.lit(luck**0.5), (F.col("units") - middle) * pull))
    forecast = week.select("product_id", F.greatest(F.lit(0.0), F.col("units") - move).alias("forecast_units"))
    stock = stock_current.select("product_id", F.col("quantity").alias("stock_quantity"))
    on_hand = F.greatest(F.lit(0), F.coalesce("stock_quantity", F.lit(0)))
    missing = F.greatest(F.lit(0.0), F.col("forecast_units") - on_hand).alias("restock_units")
    return forecast.join(stock, "product_id", "left").select("product_id", "forecast_units", "stock_quantity", missing)
