"""Keeping the marts current as facts arrive.

Two patterns:

* ``sales_mart_stream`` appends each micro-batch's orders of registered shops
  to the mart and parks the others, partitioned by shop; when a shop registers
  later, the next batch moves that shop's parked orders into the mart, and
  readers see them at once.  Every
  output is written to a folder named by the batch id, so a replayed batch
  rewrites exactly its own output.
* The views, order-stock and price-history marts are labelled with dimension
  values that may change after the fact (a product listed again, stock
  recounted).  ``labelled_mart_stream`` appends each micro-batch's labelled rows, and
  writes earlier ones again where their labels changed meanwhile (see
  :mod:`shoplens.relabelling`); readers see later changes at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplens.lake import Lake, batch_folder, overwrite_batch, read_or_none
from shoplens.operators import dimensions, marts
from shoplens.operators.staging import STAGED_BEHAVIOR_COLUMNS
from shoplens.relabelling import differing, standing_rows, with_changed_key, write_batch

ORDER_FACT_COLUMNS = ["id", "user_id", "product_id", "quantity", "purchase_date", "shop_id", "price"]


def sales_mart_stream(
    orders: DataFrame, shop_table: Callable[[], DataFrame], lake: Lake
) -> DataStreamWriter:
    """``orders`` is a streaming order table; ``shop_table`` returns the shop
    table as it is at the time of each micro-batch.

    Each batch writes, to folders named by its batch id:

    * the mart slice: new orders of registered shops, plus earlier unmatched
      orders of shops that registered since the previous batch;
    * the new unmatched orders, partitioned by shop_id, so a repair reads only
      the partitions of the shops that just arrived;
    * the set of registered shop ids, the baseline for the next batch.

    Work per batch grows with the batch and the newly registered shops, not
    with the backlog of orders whose shop has not registered yet.
    """
    mart_root = lake.processed("sales_mart")
    waiting_root = lake.staging("sales_mart_unmatched")
    shops_root = lake.staging("sales_mart_shops")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shops = marts.registered_shop_ids(shop_table()).distinct().persist()
        facts = batch.select(ORDER_FACT_COLUMNS).where(F.col("shop_id").isNotNull()).persist()
        matched = facts.join(shops, "shop_id", "left_semi")
        known = read_or_none(spark, batch_folder(shops_root, batch_id - 1)) if batch_id else None
        arrived = shops if known is None else shops.join(known, "shop_id", "left_anti")
        waiting = read_or_none(spark, waiting_root)
        if waiting is not None:
            earlier = waiting.where(F.col("batch") < F.lit(batch_id))
            repaired = earlier.join(arrived, "shop_id", "left_semi")
            matched = matched.unionByName(repaired.select(ORDER_FACT_COLUMNS))
        overwrite_batch(matched.select(ORDER_FACT_COLUMNS), mart_root, batch_id)
        unmatched = facts.join(shops, "shop_id", "left_anti").select(ORDER_FACT_COLUMNS)
        overwrite_batch(unmatched, waiting_root, batch_id, ("shop_id",))
        overwrite_batch(shops, shops_root, batch_id)
        facts.unpersist()
        shops.unpersist()

    return (
        orders.writeStream.foreachBatch(write)
        .option("checkpointLocation", lake.checkpoint("sales_mart"))
    )


def read_sales_mart(spark: SparkSession, lake: Lake, shop_table: DataFrame) -> DataFrame | None:
    """The mart, with parked orders of shops that registered since the last batch."""
    rows = read_or_none(spark, lake.processed("sales_mart"))
    if rows is None:
        return None
    seen = spark.read.parquet(lake.staging("sales_mart_shops")).select("shop_id")
    late = marts.registered_shop_ids(shop_table).distinct().join(seen, "shop_id", "left_anti")
    rows = rows.select(marts.SALES_COLUMNS)
    waiting = read_or_none(spark, lake.staging("sales_mart_unmatched"))
    if waiting is None:
        return rows
    return rows.unionByName(waiting.join(late, "shop_id", "left_semi").select(marts.SALES_COLUMNS))


@dataclass(frozen=True)
class LabelledMart:
    """A mart of facts with labels.  ``labels`` makes the current label tables, by the
    fact column that refers to each, from the input tables; ``build`` joins them."""

    name: str
    fact_columns: list[str]
    columns: list[str]
    labels: Callable[[Callable[[str], DataFrame]], dict[str, DataFrame]]
    build: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]


def _catalog_labels(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    products, shops = dimensions.current_products(table("product_data")), dimensions.current_shops(table("shop_data"))
    catalog = marts.catalog_mart(products, shops).drop("price")
    return {"button_product_id": catalog.withColumnRenamed("product_id", "button_product_id")}


def _stock_labels(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    return {"product_id": dimensions.current_stock(table("stock_data")).select("product_id", "quantity")}


def _name_labels(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    return {
        "product_id": dimensions.current_products(table("product_data")).select("product_id", "name"),
        "shop_id": dimensions.current_shops(table("shop_data")).select("shop_id", "shop_name"),
    }


VIEWS_MART = LabelledMart(
    "views_mart", STAGED_BEHAVIOR_COLUMNS, marts.VIEWS_COLUMNS, _catalog_labels,
    lambda rows, of: marts.views_mart(rows, of["button_product_id"].withColumnRenamed("button_product_id", "product_id")),
)
ORDER_STOCK_MART = LabelledMart(
    "order_stock_mart", ORDER_FACT_COLUMNS, marts.ORDER_STOCK_COLUMNS, _stock_labels,
    lambda rows, of: marts.order_stock_mart(rows, of["product_id"]),
)
PRICE_HISTORY_MART = LabelledMart(
    "price_history_mart", ORDER_FACT_COLUMNS, marts.PRICE_HISTORY_COLUMNS, _name_labels,
    lambda rows, of: marts.price_history_mart(rows, of["shop_id"], of["product_id"]),
)


def _labels_path(lake: Lake, mart: LabelledMart, key: str) -> str:
    return lake.staging(f"{mart.name}_labels_{key}")


def labelled_mart_stream(
    facts: DataFrame, mart: LabelledMart, table: Callable[[str], DataFrame], lake: Lake
) -> DataStreamWriter:
    """``facts``: streaming events or orders; ``table`` reads an input table as it is
    at the time of each micro-batch."""
    facts_root = lake.staging(f"{mart.name}_facts")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        overwrite_batch(batch, facts_root, batch_id)
        stored = spark.read.parquet(facts_root)
        now, changed = {}, {}
        for key, labels in mart.labels(table).items():
            path = _labels_path(lake, mart, key)
            overwrite_batch(labels, path, batch_id)
            now[key] = spark.read.parquet(batch_folder(path, batch_id))
            if batch_id:
                changed[key] = differing(now[key], spark.read.parquet(batch_folder(path, batch_id - 1)), key)
        new, earlier = stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id)
        write_batch(new, earlier, changed, lambda rows: mart.build(rows, now), lake.processed(mart.name), batch_id)

    return facts.select(mart.fact_columns).writeStream.foreachBatch(write).option(
        "checkpointLocation", lake.checkpoint(mart.name)
    )


def read_labelled_mart(
    spark: SparkSession, mart: LabelledMart, table: Callable[[str], DataFrame], lake: Lake
) -> DataFrame:
    """The mart with the labels of now, also where they changed since the last batch.

    Which labels changed is found first: few have as a rule, so the mart's rows are
    neither moved nor sorted to look for them."""
    now, changed = mart.labels(table), {}
    for key, labels in now.items():
        seen = spark.read.parquet(_labels_path(lake, mart, key))
        seen = seen.where(F.col("batch") == seen.agg(F.max("batch")).first()[0])
        keys = differing(labels, seen.drop("batch"), key).persist()
        if keys.count():
            changed[key] = keys
        else:
            keys.unpersist()
    rows = standing_rows(spark, lake.processed(mart.name), now)
    if not changed:
        return rows.select(mart.columns)
    for key, keys in changed.items():
        rows = rows.join(keys, key, "left_anti")
    again = with_changed_key(spark.read.parquet(lake.staging(f"{mart.name}_facts")), changed)
    return rows.select(mart.columns).unionByName(mart.build(again, now))
