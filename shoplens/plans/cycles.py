"""Repeated refresh cycles over one lasting lake.

Each cycle stages what arrived since the last one, then brings the marts up to
date without rebuilding them:

* rows of new orders and events are added;
* where the current row of a shop, listing or stock level differs from the last
  cycle's, the earlier orders and events it labels are written again (see
  :mod:`shoplens.relabelling`).

A cycle writes only folders named by its number and ends by storing how far it
read, in one file.  One that dies half-way stays unseen, and the next run writes
the same folders again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import Lake, overwrite_batch, read_or_none
from shoplens.operators import dimensions, marts
from shoplens.plans import intake, replication, view_counts
from shoplens.relabelling import differing, standing_rows, write_batch
from shoplens.sources.log_lines import APP_LOG_KINDS
from shoplens.sources.tables import OPERATIONAL_TABLES, Tables
from shoplens.streaming import ingest
from shoplens.streaming.runner import run_available

#: Columns of each mart, and the keys whose current rows label it.
MARTS: dict[str, tuple[list[str], list[str]]] = {
    "sales_mart": (marts.SALES_COLUMNS, ["shop_id"]),
    "views_mart": (marts.VIEWS_COLUMNS, ["button_product_id"]),
    "view_purchase_mart": (marts.VIEW_PURCHASE_COLUMNS, []),
    "order_stock_mart": (marts.ORDER_STOCK_COLUMNS, ["product_id"]),
    "price_history_mart": (marts.PRICE_HISTORY_COLUMNS, ["product_id", "shop_id"]),
}
#: Below every id and batch number.
START = -(1 << 63)


def mart_path(lake: Lake, name: str) -> str:
    return lake.path("marts", name)


def _finished(spark: SparkSession, lake: Lake) -> tuple[int, dict[str, int]]:
    """Number of the last finished cycle (-1 before the first), and how far it
    read: the largest id of each table, the last batch of each event source."""
    stored = read_or_none(spark, lake.path("cycles"))
    if stored is None:
        return -1, {}
    marks = stored.groupBy("name").agg(F.max("upto").alias("upto"), F.max("batch").alias("batch")).collect()
    return max(m.batch for m in marks), {m.name: m.upto for m in marks}


def _stage(spark: SparkSession, t: Tables, lake: Lake) -> tuple[DataFrame, dict[str, int]]:
    """Stage new rows and events; returns all events, and how far the staged tables reach."""
    marks = {name: replication.replicate(spark, t(name), name, lake, START)[1] for name in OPERATIONAL_TABLES}
    run_available(ingest.behavior_log_stream(intake.behavior_file_intake(t.stream("behavior_lines")), "file", lake))
    run_available(
        ingest.behavior_log_stream(intake.behavior_webhook_intake(t.stream("behavior_messages")), "webhook", lake)
    )
    events = intake.read_behavior_log(spark, lake)
    batches = events.groupBy("source").agg(F.max("batch").alias("batch"))
    return events, marks | {row.source: row.batch for row in batches.collect()}


def refresh_marts(spark: SparkSession, t: Tables, lake: Lake) -> None:
    """One cycle over the input tables ``t``."""
    last, seen = _finished(spark, lake)
    events, reached = _stage(spark, t, lake)
    if reached == seen:
        return
    cycle = last + 1

    def split(name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The staged table now, at the end of the last cycle, and what is new."""
        rows, mark = replication.read_staged(spark, lake, name), F.lit(seen.get(name, START))
        return rows, rows.where(F.col("id") <= mark), rows.where(F.col("id") > mark)

    def update(
        name: str, new: DataFrame, earlier: DataFrame, changed: dict[str, DataFrame], build: Callable[[DataFrame], DataFrame]
    ) -> None:
        write_batch(new, earlier, changed if last >= 0 else {}, build, mart_path(lake, name), cycle)

    orders, old_orders, new_orders = split("order_data")
    shop_rows, old_shop_rows, _ = split("shop_data")
    product_rows, old_product_rows, _ = split("product_data")
    stock_rows, old_stock_rows, _ = split("stock_data")
    is_new = intake.arrived_after(seen)
    old_events, new_events = events.where(~is_new), events.where(is_new)

    shops, old_shops = (dimensions.current_shops(r).select("shop_id", "shop_name") for r in (shop_rows, old_shop_rows))
    products, old_products = (dimensions.current_products(r) for r in (product_rows, old_product_rows))
    stock, old_stock = (
        dimensions.current_stock(r).select("product_id", "quantity") for r in (stock_rows, old_stock_rows)
    )
    catalog = marts.catalog_mart(products, shops)
    old_catalog = marts.catalog_mart(old_products, old_shops)
    relabelled = differing(catalog.drop("price"), old_catalog.drop("price"), "product_id")

    update(
        "sales_mart", new_orders, old_orders,
        {"shop_id": differing(shops.select("shop_id"), old_shops.select("shop_id"), "shop_id")},
        lambda rows: marts.sales_mart(rows, shop_rows),
    )
    update(
        "views_mart", new_events, old_events,
        {"button_product_id": relabelled.withColumnRenamed("product_id", "button_product_id")},
        lambda rows: marts.views_mart(rows, catalog),
    )
    update(
        "view_purchase_mart", new_events, old_events, {},
        lambda rows: marts.view_purchase_mart(rows, orders).unionByName(
            marts.view_purchase_mart(old_events, new_orders)
        ),
    )
    update(
        "order_stock_mart", new_orders, old_orders,
        {"product_id": differing(stock, old_stock, "product_id")},
        lambda rows: marts.order_stock_mart(rows, stock),
    )
    names, old_names = (p.select("product_id", "name") for p in (products, old_products))
    update(
        "price_history_mart", new_orders, old_orders,
        {"product_id": differing(names, old_names, "product_id"), "shop_id": differing(shops, old_shops, "shop_id")},
        lambda rows: marts.price_history_mart(rows, shops, products),
    )
    marks = spark.createDataFrame(list(reached.items()), "name string, upto bigint")
    overwrite_batch(marks.coalesce(1), lake.path("cycles"), cycle)


def read_mart(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A mart as of the last finished cycle."""
    columns, keys = MARTS[name]
    last, _ = _finished(spark, lake)
    return standing_rows(spark, mart_path(lake, name), keys, last).select(columns)


def platform_cycle(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """One scheduled run: the marts and click counts, and new application log lines."""
    t = Tables(spark, tables_dir)
    refresh_marts(spark, t, lake)
    view_counts.count_new_views(spark, lake)
    run_available(ingest.app_log_intake_stream(t.stream("app_log_lines"), lake))


def stored_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """table_name, row_count of each staged table and mart of ``lake``."""
    tables = {name: replication.read_staged(spark, lake, name) for name in OPERATIONAL_TABLES}
    tables["user_behavior_log"] = intake.read_behavior_log(spark, lake)
    tables |= {name: read_mart(spark, lake, name) for name in MARTS}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    kinds = spark.createDataFrame([(k,) for k in APP_LOG_KINDS], "kind string")
    logs = read_or_none(spark, intake.app_log_path(lake), "kind string, outcome string")
    parsed = kinds.withColumn("outcome", F.lit(None).cast("string")) if logs is None else kinds.join(
        logs.where(F.col("outcome") == intake.PARSED).select("kind", "outcome"), "kind", "left"
    )
    counts.append(
        parsed.groupBy(F.concat(F.lit("log_"), "kind").alias("table_name")).agg(F.count("outcome").alias("row_count"))
    )
    return reduce(DataFrame.unionByName, counts)
