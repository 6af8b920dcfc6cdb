"""Streaming jobs over a folder of input tables.

Each job reads its inputs as streams (new Parquet files of a table become new
micro-batches), processes everything available with an ``availableNow``
trigger, restarts once from its checkpoint (which must add nothing), and
returns the final content of what it wrote.  Given a ``lake``, a job goes on from
where its last run there ended; without one it starts a new lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import Lake
from shoplens.operators import dimensions, marts
from shoplens.operators.staging import stage_behavior_log
from shoplens.plans import intake
from shoplens.sources import log_lines, purchase_queue, webhook
from shoplens.sources.tables import Tables
from shoplens.streaming import coupons as coupon_streams
from shoplens.streaming import ingest, metrics, pairs
from shoplens.streaming import marts as mart_streams
from shoplens.streaming.runner import run_available


def _run_twice(make_writer) -> None:
    """Run to completion, then restart from the checkpoint."""
    run_available(make_writer())
    run_available(make_writer())


def staged_behavior_stream(t: Tables, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming behaviour events from both sources, parsed as in batch."""
    files = log_lines.parsed_behavior_lines(
        log_lines.classify_behavior_lines(t.stream("behavior_lines", max_files_per_trigger))
    )
    hooks = webhook.parsed_behavior_messages(
        webhook.classify_behavior_messages(t.stream("behavior_messages", max_files_per_trigger))
    )
    return stage_behavior_log(files, hooks)


# ---------------------------------------------------------------- intake


def behavior_log_file_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1, lake: Lake | None = None
) -> DataFrame:
    """Load UI-action log lines as they land, a bounded number of files per batch."""
    lake = lake or Lake.fresh(spark, "behavior_file_stream")
    t = Tables(spark, tables_dir)

    def rows():
        return intake.behavior_file_intake(t.stream("behavior_lines", max_files_per_trigger))

    _run_twice(lambda: ingest.behavior_log_stream(rows(), "file", lake))
    return intake.read_behavior_source("file", lake, rows()).select(log_lines.BEHAVIOR_COLUMNS)


def app_log_file_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1, lake: Lake | None = None
) -> DataFrame:
    """Loads the three application log kinds; returns kind, outcome, rows."""
    lake = lake or Lake.fresh(spark, "app_log_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: ingest.app_log_intake_stream(t.stream("app_log_lines", max_files_per_trigger), lake))
    loaded = spark.read.schema("kind string, outcome string").parquet(intake.app_log_path(lake))
    return loaded.groupBy("kind", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def behavior_webhook_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Ingest webhook posts continuously into the staged behaviour table."""
    lake = lake or Lake.fresh(spark, "webhook_stream")
    t = Tables(spark, tables_dir)
    _run_twice(
        lambda: ingest.behavior_log_stream(intake.behavior_webhook_intake(t.stream("behavior_messages")), "webhook", lake)
    )
    written = intake.behavior_webhook_intake(t("behavior_messages"))
    return intake.read_behavior_source("webhook", lake, written).select(webhook.WEBHOOK_COLUMNS)


def behavior_union_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Both behaviour sources into the staged behaviour table, one checkpoint each."""
    lake = lake or Lake.fresh(spark, "behavior_union_stream")
    t = Tables(spark, tables_dir)
    for _ in range(2):
        lines, posts = t.stream("behavior_lines"), t.stream("behavior_messages")
        run_available(ingest.behavior_log_stream(intake.behavior_file_intake(lines), "file", lake))
        run_available(ingest.behavior_log_stream(intake.behavior_webhook_intake(posts), "webhook", lake))
    return intake.read_behavior_log(spark, lake).drop("batch")


def purchase_queue_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Decode the purchase queues continuously into typed purchases."""
    lake = lake or Lake.fresh(spark, "purchase_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: ingest.purchase_intake_stream(t.stream("purchase_messages"), lake))
    written = intake.purchase_intake(t("purchase_messages"))
    rows = intake.read_partition(intake.purchase_path(lake), written, outcome=intake.PARSED)
    return rows.select(purchase_queue.PURCHASE_COLUMNS)


# ---------------------------------------------------------------- marts


def sales_mart_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Keep the sales mart current as orders arrive, repairing late shops."""
    lake = lake or Lake.fresh(spark, "sales_mart_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: mart_streams.sales_mart_stream(t.stream("order_data"), lambda: t("shop_data"), lake))
    return mart_streams.read_sales_mart(spark, lake, t("shop_data"))


def views_mart_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append behaviour events with their product's listing and shop, and repair those
    whose listing or shop comes or changes later."""
    lake = lake or Lake.fresh(spark, "views_mart_stream")
    t = Tables(spark, tables_dir)
    return _labelled_mart(t, lambda: staged_behavior_stream(t), mart_streams.VIEWS_MART, lake)


def order_stock_mart_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append orders with their product's stock, and repair those whose stock changes."""
    lake = lake or Lake.fresh(spark, "order_stock_mart_stream")
    t = Tables(spark, tables_dir)
    return _labelled_mart(t, lambda: t.stream("order_data"), mart_streams.ORDER_STOCK_MART, lake)


def price_history_mart_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append orders with the names of their listing and shop, and repair those whose names change."""
    lake = lake or Lake.fresh(spark, "price_history_mart_stream")
    t = Tables(spark, tables_dir)
    return _labelled_mart(t, lambda: t.stream("order_data"), mart_streams.PRICE_HISTORY_MART, lake)


def _labelled_mart(t: Tables, facts, mart: mart_streams.LabelledMart, lake: Lake) -> DataFrame:
    _run_twice(lambda: mart_streams.labelled_mart_stream(facts(), mart, t, lake))
    return mart_streams.read_labelled_mart(t.spark, mart, t, lake)


def view_purchase_stream(
    spark: SparkSession, tables_dir: str, lookback_seconds: int = 86_400, lake: Lake | None = None
) -> DataFrame:
    """Keep view-purchase pairs current within a bounded look-back."""
    lake = lake or Lake.fresh(spark, "view_purchase_stream")
    t = Tables(spark, tables_dir)
    _run_twice(
        lambda: pairs.view_purchase_stream(staged_behavior_stream(t), t.stream("order_data"), lake, lookback_seconds)
    )
    return spark.read.parquet(lake.processed("view_purchase_pairs")).select(marts.VIEW_PURCHASE_COLUMNS)


# ---------------------------------------------------------------- metrics


def units_per_minute_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Keep units per one-minute window fresh; late orders still count."""
    lake = lake or Lake.fresh(spark, "units_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: metrics.units_per_minute_stream(t.stream("order_data"), lake))
    return metrics.read_shop_sums(spark, lake, "units_per_minute", "quantity", t("shop_data"))


def revenue_per_minute_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Keep revenue per one-minute window fresh; late orders still count."""
    lake = lake or Lake.fresh(spark, "revenue_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: metrics.revenue_per_minute_stream(t.stream("order_data"), lake))
    return metrics.read_shop_sums(spark, lake, "revenue_per_minute", "revenue_per_minute", t("shop_data"))


def _catalogued(rows: DataFrame, t: Tables) -> DataFrame:
    """Rows of products that are in the catalog now."""
    catalog = marts.catalog_mart(
        dimensions.current_products(t("product_data")), dimensions.current_shops(t("shop_data"))
    )
    products = catalog.select(F.col("product_id").alias("button_product_id"))
    return rows.join(products, "button_product_id", "left_semi")


def unique_viewers_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Keep exact distinct viewers per product and minute window fresh."""
    lake = lake or Lake.fresh(spark, "viewers_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: metrics.unique_viewers_stream(staged_behavior_stream(t), lake))
    return _catalogued(metrics.read_unique_viewers(spark, lake), t)


def trending_products_stream(
    spark: SparkSession, tables_dir: str, slide: str = "5 minutes", lake: Lake | None = None
) -> DataFrame:
    """Keep clicks per product over sliding one-hour windows fresh."""
    lake = lake or Lake.fresh(spark, "trending_stream")
    t = Tables(spark, tables_dir)
    _run_twice(lambda: metrics.trending_stream(staged_behavior_stream(t), lake, slide))
    windows = metrics.read_trending(spark, lake, slide)
    return _catalogued(windows, t).select("window_start", "window_end", "button_product_id", "view_count")


# ---------------------------------------------------------------- rewards


def coupon_stream(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """The reward service over the purchase queues: invalid messages go to the
    intake quarantine, coupons and their reward messages to the lake."""
    lake = lake or Lake.fresh(spark, "coupon_stream")
    t = Tables(spark, tables_dir)

    def purchases():
        classified = purchase_queue.classify_purchase_messages(t.stream("purchase_messages"))
        return purchase_queue.parsed_purchase_messages(classified)

    _run_twice(lambda: ingest.purchase_intake_stream(t.stream("purchase_messages"), lake))
    _run_twice(lambda: coupon_streams.coupon_stream(purchases(), lake))
    return coupon_streams.read_coupons(spark, lake)


# DuckDB statements of what each stream's final content must equal, used to
# check the streaming jobs: the batch query over the whole input.
def _sql():
    from shoplens.operators.marts import (
        ORDER_STOCK_MART_SQL,
        PRICE_HISTORY_MART_SQL,
        VIEW_PURCHASE_MART_SQL,
        VIEWS_MART_SQL,
    )
    from shoplens.operators.rewards import coupons_by_price_sql
    from shoplens.operators.sales import (
        REVENUE_PER_MINUTE_SQL,
        SALES_MART_SQL,
        UNITS_PER_MINUTE_SQL,
    )
    from shoplens.operators.viewing import UNIQUE_VIEWERS_PER_MINUTE_SQL
    from shoplens.sources.purchase_queue import INGEST_PURCHASE_QUEUE_SQL

    view_purchase = f"""
SELECT * FROM ({VIEW_PURCHASE_MART_SQL})
WHERE purchase_date - view_date <= INTERVAL 86400 SECONDS
"""
    units = f"""
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, quantity
FROM ({UNITS_PER_MINUTE_SQL})
"""
    revenue = f"""
SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, revenue_per_minute
FROM ({REVENUE_PER_MINUTE_SQL})
"""
    viewers = f"""
SELECT button_product_id, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, unique_users
FROM ({UNIQUE_VIEWERS_PER_MINUTE_SQL})
"""
    trending = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, button_product_id, count(*) AS view_count
FROM (
  SELECT button_product_id,
         make_timestamptz((epoch_us(date) // 300000000 - k) * 300000000) AS window_start
  FROM ({VIEWS_MART_SQL}), range(0, 12) AS r(k)
  WHERE action = 'click' AND date IS NOT NULL)
GROUP BY 1, 2, 3
"""
    return {
        "sales_mart": SALES_MART_SQL,
        "views_mart": VIEWS_MART_SQL,
        "order_stock_mart": ORDER_STOCK_MART_SQL,
        "price_history_mart": PRICE_HISTORY_MART_SQL,
        "view_purchase": view_purchase,
        "units": units,
        "revenue": revenue,
        "viewers": viewers,
        "trending": trending,
        "coupons": coupons_by_price_sql(INGEST_PURCHASE_QUEUE_SQL),
    }


_STREAM_SQL = _sql()
SALES_MART_STREAM_SQL = _STREAM_SQL["sales_mart"]
VIEWS_MART_STREAM_SQL = _STREAM_SQL["views_mart"]
ORDER_STOCK_MART_STREAM_SQL = _STREAM_SQL["order_stock_mart"]
PRICE_HISTORY_MART_STREAM_SQL = _STREAM_SQL["price_history_mart"]
VIEW_PURCHASE_STREAM_SQL = _STREAM_SQL["view_purchase"]
UNITS_PER_MINUTE_STREAM_SQL = _STREAM_SQL["units"]
REVENUE_PER_MINUTE_STREAM_SQL = _STREAM_SQL["revenue"]
UNIQUE_VIEWERS_STREAM_SQL = _STREAM_SQL["viewers"]
TRENDING_PRODUCTS_STREAM_SQL = _STREAM_SQL["trending"]
COUPON_STREAM_SQL = _STREAM_SQL["coupons"]
