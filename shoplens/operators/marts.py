"""Marts: the pre-joined, unaggregated inputs of the reports.

Dimension sides (current shops, products, stock) are one row per key, so a
join never fans a fact out.  The planner broadcasts a dimension when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-checks that against the real size at runtime; larger ones fall back to a
shuffle join whose hot keys AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import minute_floor
from shoplens.operators.staging import clicks

SALES_COLUMNS = ["id", "user_id", "product_id", "quantity", "purchase_date", "shop_id", "price"]
CATALOG_COLUMNS = ["product_id", "name", "price", "shop_id", "shop_name"]
VIEWS_COLUMNS = [
    "source",
    "user_author_id",
    "action",
    "date",
    "button_product_id",
    "name",
    "shop_id",
    "shop_name",
]
VIEW_PURCHASE_COLUMNS = [
    "user_author_id",
    "product_id",
    "view_date",
    "order_id",
    "purchase_date",
    "shop_id",
]
ORDER_STOCK_COLUMNS = ["id", "product_id", "quantity", "shop_id", "stock_quantity"]
PRICE_HISTORY_COLUMNS = ["id", "product_id", "price", "purchase_date", "shop_id", "name", "shop_name"]


def registered_shop_ids(shop_data: DataFrame) -> DataFrame:
    """Shop ids of the shop table, repeats included: they are only used as the
    right side of semi and anti joins, which never repeat a left row."""
    return shop_data.where(F.col("shop_id").isNotNull()).select("shop_id")


def sales_mart(orders: DataFrame, shop_data: DataFrame) -> DataFrame:
    """Orders of registered shops, each once even if its shop registered twice."""
    shops = registered_shop_ids(shop_data)
    return orders.select(SALES_COLUMNS).join(shops, "shop_id", "left_semi").select(SALES_COLUMNS)


def catalog_mart(products_current: DataFrame, shops_current: DataFrame) -> DataFrame:
    """Current listings whose current shop is registered, with the shop name."""
    shops = shops_current.select("shop_id", "shop_name")
    return products_current.join(shops, "shop_id").select(CATALOG_COLUMNS)


def views_mart(behavior: DataFrame, catalog: DataFrame) -> DataFrame:
    """Behaviour events on catalogued products, labelled with the product's
    name and shop.  Each event matches at most one catalog row."""
    labels = catalog.select(
        F.col("product_id").alias("button_product_id"), "name", "shop_id", "shop_name"
    )
    return behavior.join(labels, "button_product_id").select(VIEWS_COLUMNS)


def view_purchase_mart(behavior: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (view, later purchase) pair of one user and one product, the view's
    minute strictly before the purchase's minute.  An equi-join on
    (user, product) with the minute comparison as its residual condition."""
    views = clicks(behavior).select(
        F.col("user_author_id").alias("user"),
        F.col("button_product_id").alias("product"),
        F.col("date").alias("view_date"),
        minute_floor("date").alias("view_minute"),
    )
    buys = orders.select(
        F.col("user_id").alias("user"),
        F.col("product_id").alias("product"),
        F.col("id").alias("order_id"),
        "purchase_date",
        "shop_id",
        minute_floor("purchase_date").alias("purchase_minute"),
    )
    pairs = views.join(
        buys,
        (views.user == buys.user)
        & (views.product == buys.product)
        & (views.view_minute < buys.purchase_minute),
    )
    return pairs.select(
        views.user.alias("user_author_id"),
        views.product.alias("product_id"),
        "view_date",
        "order_id",
        "purchase_date",
        "shop_id",
    )


def order_stock_mart(orders: DataFrame, stock_current: DataFrame) -> DataFrame:
    """Each order beside the current stock level of its product."""
    stock = stock_current.select("product_id", F.col("quantity").alias("stock_quantity"))
    return orders.select("id", "product_id", "quantity", "shop_id").join(stock, "product_id").select(
        ORDER_STOCK_COLUMNS
    )


def price_history_mart(
    orders: DataFrame, shops_current: DataFrame, products_current: DataFrame
) -> DataFrame:
    """Orders of a current shop and a current listing, with the listing's name
    and the shop's name; the price is the order's line price."""
    shops = shops_current.select("shop_id", "shop_name")
    names = products_current.select("product_id", "name")
    return (
        orders.select("id", "product_id", "price", "purchase_date", "shop_id")
        .join(shops, "shop_id")
        .join(names, "product_id")
        .select(PRICE_HISTORY_COLUMNS)
    )


# DuckDB statements used to check the Spark jobs.
def _sql():
    from shoplens.operators.dimensions import (
        CURRENT_PRODUCTS_SQL,
        CURRENT_SHOPS_SQL,
        CURRENT_STOCK_SQL,
    )
    from shoplens.operators.staging import STAGE_BEHAVIOR_LOG_SQL

    catalog = f"""
SELECT p.product_id, p.name, p.price, p.shop_id, s.shop_name
FROM ({CURRENT_PRODUCTS_SQL}) p JOIN ({CURRENT_SHOPS_SQL}) s ON p.shop_id = s.shop_id
"""
    views = f"""
SELECT b.source, b.user_author_id, b.action, b.date, b.button_product_id, c.name, c.shop_id, c.shop_name
FROM ({STAGE_BEHAVIOR_LOG_SQL}) b JOIN ({catalog}) c ON b.button_product_id = c.product_id
"""
    view_purchase = f"""
SELECT v.user_author_id, v.button_product_id AS product_id, v.date AS view_date, o.id AS order_id,
       o.purchase_date, o.shop_id
FROM ({STAGE_BEHAVIOR_LOG_SQL}) v JOIN order_data o
  ON v.user_author_id = o.user_id AND v.button_product_id = o.product_id
 AND date_trunc('minute', v.date) < date_trunc('minute', o.purchase_date)
WHERE v.action = 'click'
"""
    order_stock = f"""
SELECT o.id, o.product_id, o.quantity, o.shop_id, s.quantity AS stock_quantity
FROM order_data o JOIN ({CURRENT_STOCK_SQL}) s ON o.product_id = s.product_id
"""
    price_history = f"""
SELECT o.id, o.product_id, o.price, o.purchase_date, o.shop_id, p.name, s.shop_name
FROM order_data o JOIN ({CURRENT_SHOPS_SQL}) s ON o.shop_id = s.shop_id
JOIN ({CURRENT_PRODUCTS_SQL}) p ON o.product_id = p.product_id
"""
    return catalog, views, view_purchase, order_stock, price_history


(
    CATALOG_MART_SQL,
    VIEWS_MART_SQL,
    VIEW_PURCHASE_MART_SQL,
    ORDER_STOCK_MART_SQL,
    PRICE_HISTORY_MART_SQL,
) = _sql()
