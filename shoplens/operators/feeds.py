"""Message encodings: the purchase feed and the coupon queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import MICROS_PER_SECOND, timestamp_to_epoch_decimal

#: Queue name prefix of the per-shop purchase queues ('compras_loja<shop_id>').
PURCHASE_QUEUE_PREFIX = "compras_loja"

FEED_DATE_COLUMNS = ("purchase_date", "payment_date", "shipping_date", "delivery_date")


def order_feed(orders: DataFrame) -> DataFrame:
    """id, shop_id, queue, body: each order of a known shop as a purchase
    message; dates are epoch seconds exact to the microsecond and nulls are
    written as JSON null.  The order id is not part of the body."""
    payload = F.struct(
        F.col("user_id"),
        F.col("product_id"),
        F.col("quantity"),
        *[timestamp_to_epoch_decimal(c).alias(c) for c in FEED_DATE_COLUMNS],
        F.col("shop_id"),
        F.col("price"),
    )
    return orders.where(F.col("shop_id").isNotNull()).select(
        "id",
        "shop_id",
        F.concat(F.lit(PURCHASE_QUEUE_PREFIX), F.col("shop_id").cast("string")).alias("queue"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("body"),
    )


def coupon_messages(coupons: DataFrame) -> DataFrame:
    """user_id, store_id, timestamp (whole epoch seconds, rounded down) and the
    JSON message the coupon queue carries."""
    micros = F.unix_micros("coupon_time")
    seconds = ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast(
        "bigint"
    )
    fields = coupons.select(
        "user_id", F.col("shop_id").alias("store_id"), seconds.alias("timestamp")
    )
    return fields.withColumn(
        "message", F.to_json(F.struct("user_id", "store_id", "timestamp"), {"ignoreNullFields": "false"})
    )
