"""Fresh per-window metrics over streams.

One-minute windows (units, revenue, distinct viewers) and sliding one-hour windows
(click counts).  No watermark is set by default, so an event is counted however late
it arrives; the state of units and revenue holds one small row per window and shop.
Pass ``watermark`` to bound it when orders later than that may be dropped.

Sliding windows are counted in panes as long as the slide.  They need no state: each
batch stores its own counts, which are added up when batches are merged or read, and
readers add up the panes of each hour.  Viewers need none either: each batch stores
its distinct ones, and repeats between batches go when batches are merged or read.

Shops and products may register after their orders and views.  The streams
therefore measure all of them, and reading a metric keeps those registered by
then.

Updates go to a :class:`~shoplens.streaming.merged_log.MergedLog`, in which a replayed
batch replaces its own folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplens.functions import minute_floor
from shoplens.lake import Lake
from shoplens.operators.marts import registered_shop_ids
from shoplens.operators.sales import line_revenue
from shoplens.operators.staging import clicks
from shoplens.streaming.merged_log import MergedLog, added, distinct, newest


def _window_log(lake: Lake, name: str, key: str, value: str) -> MergedLog:
    """Sums by window and ``key``; each update replaces the one before."""
    schema = f"window_start timestamp, {key} bigint, {value} bigint"
    return MergedLog(lake.processed(name), schema, newest(["window_start", key]))


def _writer(rows: DataFrame, log: MergedLog, lake: Lake, name: str) -> DataStreamWriter:
    return rows.writeStream.foreachBatch(log.write).option("checkpointLocation", lake.checkpoint(name))


def _sums(
    rows: DataFrame, time_col: str, length: str, key: str, agg: Column, out: str, watermark: str | None
) -> DataFrame:
    dated = rows.where(F.col(time_col).isNotNull())
    if watermark:
        dated = dated.withWatermark(time_col, watermark)
    return dated.groupBy(F.window(time_col, length).alias("w"), key).agg(agg.alias(out)).select(
        F.col("w.start").alias("window_start"), key, out
    )


def units_per_minute_stream(orders: DataFrame, lake: Lake, watermark: str | None = None) -> DataStreamWriter:
    """``orders``: streaming orders of any shop."""
    return _shop_sums(orders, lake, "units_per_minute", F.sum("quantity"), "quantity", watermark)


def revenue_per_minute_stream(orders: DataFrame, lake: Lake, watermark: str | None = None) -> DataStreamWriter:
    return _shop_sums(orders, lake, "revenue_per_minute", F.sum(line_revenue()), "revenue_per_minute", watermark)


def _shop_sums(orders: DataFrame, lake: Lake, name: str, agg: Column, value: str, watermark: str | None) -> DataStreamWriter:
    rows = _sums(orders, "purchase_date", "1 minute", "shop_id", agg, value, watermark)
    return _writer(rows, _window_log(lake, name, "shop_id", value), lake, name).outputMode("update")


def read_shop_sums(spark: SparkSession, lake: Lake, name: str, value: str, shops: DataFrame) -> DataFrame:
    """window_start, window_end and ``value`` summed over the shops in the table ``shops``."""
    windows = _window_log(lake, name, "shop_id", value).read(spark)
    known = windows.join(registered_shop_ids(shops).distinct(), "shop_id", "left_semi")
    end = (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end")
    return known.groupBy("window_start").agg(F.sum(value).alias(value)).select("window_start", end, value)


def _viewer_log(lake: Lake) -> MergedLog:
    schema = "button_product_id bigint, window_start timestamp, user_author_id bigint"
    return MergedLog(lake.processed("minute_viewers"), schema, distinct)


def unique_viewers_stream(behavior: DataFrame, lake: Lake) -> DataStreamWriter:
    """Store the viewers of each product's minute; ``behavior``: streaming events."""
    viewers = clicks(behavior).where(F.col("date").isNotNull()).select(
        "button_product_id", minute_floor("date").alias("window_start"), "user_author_id"
    )
    log = _viewer_log(lake)
    return viewers.writeStream.foreachBatch(lambda batch, batch_id: log.write(batch.distinct(), batch_id)).option(
        "checkpointLocation", lake.checkpoint("minute_viewers")
    )


def read_unique_viewers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Distinct known viewers per product and minute."""
    viewers = _viewer_log(lake).read(spark)
    return viewers.groupBy("button_product_id", "window_start").agg(F.count("user_author_id").alias("unique_users")).select(
        "button_product_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"), "unique_users"
    )


def _trending_log(lake: Lake) -> MergedLog:
    schema = "window_start timestamp, button_product_id bigint, view_count bigint"
    return MergedLog(lake.processed("trending_clicks"), schema, added(["window_start", "button_product_id"]))


def trending_stream(behavior: DataFrame, lake: Lake, slide: str = "5 minutes") -> DataStreamWriter:
    """Store click counts per product and pane, the time that one-hour windows slide by."""
    log = _trending_log(lake)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(_sums(batch, "date", slide, "button_product_id", F.count(F.lit(1)), "view_count", None), batch_id)

    return clicks(behavior).writeStream.foreachBatch(write).option("checkpointLocation", lake.checkpoint("trending_clicks"))


def read_trending(spark: SparkSession, lake: Lake, slide: str = "5 minutes") -> DataFrame:
    """Click counts per product over one-hour windows that start every ``slide``, which
    must divide the hour."""
    panes = _trending_log(lake).read(spark, by="button_product_id")  # all windows of a product are added up in one task
    hour, step = F.expr("INTERVAL 1 HOUR"), F.expr(f"INTERVAL {slide}")
    starts = F.sequence(F.col("window_start") - hour + step, F.col("window_start"), step)
    windows = panes.withColumn("window_start", F.explode(starts))
    return windows.groupBy("window_start", "button_product_id").agg(F.sum("view_count").alias("view_count")).select(
        "window_start", (F.col("window_start") + hour).alias("window_end"), "button_product_id", "view_count"
    )
