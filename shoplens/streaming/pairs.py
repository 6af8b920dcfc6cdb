"""View-purchase pairs from two growing inputs.

Views and orders are read as one stream.  Each micro-batch stores its rows, then
pairs its new views with all stored orders and its new orders with the views of
earlier batches, so every pair is found exactly once, in the batch that brings
its second half, however late that is.  The look-back limits only the time
between a view and its purchase.  Rows are stored by time, in slots as long as the
look-back, and a batch reads only the slots of its own rows and their neighbours.

Pairs are joined on user, product and a time bucket as long as the look-back, so
a user who keeps viewing one product is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplens.functions import MICROS_PER_SECOND, minute_floor
from shoplens.lake import Lake, overwrite_batch
from shoplens.operators.marts import VIEW_PURCHASE_COLUMNS
from shoplens.operators.staging import clicks
from shoplens.spans import busy_ranges, in_ranges, write_in_spans

EVENTS = (
    "is_view boolean, user bigint, product bigint, micros bigint, order_id bigint, shop_id bigint, "
    "batch bigint, first_slot bigint, last_slot bigint"
)


def _events(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """Clicks and orders that can pair, in one layout (order_id is null for clicks)."""
    none = F.lit(None).cast("bigint")
    views = clicks(behavior).select(
        F.lit(True).alias("is_view"),
        F.col("user_author_id").alias("user"),
        F.col("button_product_id").alias("product"),
        F.unix_micros("date").alias("micros"),
        none.alias("order_id"),
        none.alias("shop_id"),
    )
    buys = orders.select(
        F.lit(False).alias("is_view"),
        F.col("user_id").alias("user"),
        F.col("product_id").alias("product"),
        F.unix_micros("purchase_date").alias("micros"),
        F.col("id").alias("order_id"),
        "shop_id",
    )
    return views.unionByName(buys).dropna(subset=["user", "product", "micros"])


def pairs_within(views: DataFrame, buys: DataFrame, lookback: int) -> DataFrame:
    """Pairs of a view and a later-minute order at most ``lookback`` microseconds after it."""
    bucket = F.floor(F.col("micros") / F.lit(max(lookback, 1)))
    seen = views.select(
        "user", "product", F.col("micros").alias("seen"), F.explode(F.array(bucket, bucket + 1)).alias("bucket")
    )
    bought = buys.select("user", "product", F.col("micros").alias("bought"), bucket.alias("bucket"), "order_id", "shop_id")
    view_date, purchase_date = F.timestamp_micros("seen"), F.timestamp_micros("bought")
    return (
        seen.join(bought, ["user", "product", "bucket"])
        .where((F.col("bought") - F.col("seen") <= lookback) & (minute_floor(view_date) < minute_floor(purchase_date)))
        .select(
            F.col("user").alias("user_author_id"),
            F.col("product").alias("product_id"),
            view_date.alias("view_date"),
            "order_id",
            purchase_date.alias("purchase_date"),
            "shop_id",
        )
        .select(VIEW_PURCHASE_COLUMNS)
    )


def view_purchase_stream(
    behavior: DataFrame, orders: DataFrame, lake: Lake, lookback_seconds: int = 86_400
) -> DataStreamWriter:
    """``behavior`` and ``orders``: streaming behaviour events and orders."""
    events_root = lake.staging("view_purchase_events")
    lookback = lookback_seconds * MICROS_PER_SECOND
    slot = F.floor(F.col("micros") / F.lit(max(lookback, 1)))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_in_spans(batch, slot, events_root, batch_id)
        events = spark.read.schema(EVENTS).parquet(events_root)
        new = events.where(F.col("batch") == batch_id)
        near = in_ranges(slot, [(low - 1, high + 1) for low, high in busy_ranges(new, slot)])
        stored = events.where(near)
        orders_so_far = stored.where(~F.col("is_view") & (F.col("batch") <= batch_id))
        earlier_views = stored.where(F.col("is_view") & (F.col("batch") < batch_id))
        found = pairs_within(new.where("is_view"), orders_so_far, lookback).unionByName(
            pairs_within(earlier_views, new.where("not is_view"), lookback)
        )
        overwrite_batch(found, lake.processed("view_purchase_pairs"), batch_id)

    return (
        _events(behavior, orders)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", lake.checkpoint("view_purchase_pairs"))
    )
