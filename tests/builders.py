"""Small input tables built inside the tests (all values are made up)."""

from datetime import datetime

ORDER_DDL = (
    "id bigint, user_id bigint, product_id bigint, quantity bigint, purchase_date timestamp, "
    "payment_date timestamp, shipping_date timestamp, delivery_date timestamp, shop_id bigint, price bigint"
)
SHOP_DDL = "id bigint, shop_id bigint, shop_name string"
PRODUCT_DDL = (
    "id bigint, product_id bigint, name string, image string, price bigint, description string, shop_id bigint"
)
STOCK_DDL = "id bigint, product_id bigint, quantity bigint, shop_id bigint"
BEHAVIOR_DDL = "source string, user_author_id bigint, action string, button_product_id bigint, date timestamp"


def at(hh, mm, ss=0, day=10):
    return datetime(2024, 3, day, hh, mm, ss)


def order(id, user, product, qty, when, shop, price):
    return (id, user, product, qty, when, None, None, None, shop, price)


def shops(spark, rows):
    return spark.createDataFrame(rows, SHOP_DDL)


def products(spark, rows):
    return spark.createDataFrame(
        [(i, p, name, None, price, None, shop) for i, p, name, price, shop in rows], PRODUCT_DDL
    )


def stock(spark, rows):
    return spark.createDataFrame(rows, STOCK_DDL)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def behavior(spark, rows):
    return spark.createDataFrame(rows, BEHAVIOR_DDL)
