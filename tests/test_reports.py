"""Reports on a hand-sized marketplace whose answers are worked out by hand.

The shops, products, orders and clicks are made up for the tests.
"""

from datetime import date, datetime

import pytest

from shoplens.operators import conversion, dimensions, marts, pricing, sales, stock, viewing
from tests.builders import at, behavior, order, orders, products, shops, stock as stock_rows

AS_OF = at(10, 30)


@pytest.fixture(scope="module")
def market(spark):
    shop_df = shops(spark, [(1, 1, "North"), (2, 2, "South")])
    product_df = products(spark, [(1, 10, "Lamp", 50, 1), (2, 20, "Desk", 90, 2), (3, 30, "Mug", 5, 1)])
    stock_df = stock_rows(spark, [(1, 10, 3, 2), (2, 20, -2, 1)])
    order_df = orders(
        spark,
        [
            order(1, 1, 10, 2, at(10, 0, 10), 1, 100),
            order(2, 2, 10, 3, at(10, 0, 50), 1, 60),
            order(3, 1, 20, 5, at(10, 5, 0), 2, 40),
            order(4, 3, 10, 4, at(10, 5, 30), 1, 80),
            order(5, 3, 30, 1, at(10, 7, 0), 9, 10),  # shop 9 is not registered
        ],
    )
    events = behavior(
        spark,
        [
            ("file", 1, "click", 10, at(9, 58, 5)),
            ("file", 1, "click", 10, at(9, 58, 40)),
            ("file", 2, "click", 10, at(9, 58, 50)),
            ("webhook", 1, "click", 10, at(10, 0, 5)),
            ("file", 1, "hover", 0, at(10, 1, 0)),
            ("file", 2, "click", 20, at(10, 15, 0, day=9)),
            ("webhook", 2, "click", 99, at(10, 2, 0)),  # product 99 is not catalogued
        ],
    )
    catalog = marts.catalog_mart(dimensions.current_products(product_df), dimensions.current_shops(shop_df))
    return {
        "shops": shop_df,
        "products": product_df,
        "stock": stock_df,
        "orders": order_df,
        "behavior": events,
        "sales": marts.sales_mart(order_df, shop_df),
        "views": marts.views_mart(events, catalog),
        "catalog": catalog,
        "order_stock": marts.order_stock_mart(order_df, dimensions.current_stock(stock_df)),
        "history": marts.price_history_mart(
            order_df, dimensions.current_shops(shop_df), dimensions.current_products(product_df)
        ),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_units_per_minute_drops_unknown_shop(market):
    assert rows(sales.sort_by_minute(sales.units_per_minute(market["sales"]))) == [(at(10, 0), 5), (at(10, 5), 9)]
    assert rows(sales.units_per_minute_average(market["sales"])) == [(7.0,)]


def test_revenue_multiplies_quantity_and_price(market):
    assert sorted(rows(sales.revenue_per_minute(market["sales"]))) == [(at(10, 0), 380), (at(10, 5), 520)]
    assert rows(sales.revenue_per_minute_average(market["sales"])) == [(450.0,)]
    assert sorted(rows(sales.revenue_price_as_total(market["sales"]))) == [(at(10, 0), 160), (at(10, 5), 120)]


def test_shop_filter_and_by_shop_agree(market):
    by_shop = rows(sales.units_per_minute_by_shop(market["sales"]))
    for shop_id in (1, 2):
        mine = sorted((m, q) for s, m, q in by_shop if s == shop_id)
        assert mine == sorted(rows(sales.units_per_minute(market["sales"], shop_id)))
    assert rows(sales.units_per_minute(market["sales"], 0)) == []


def test_unique_viewers_count_repeat_clicks_once(market):
    got = sorted(rows(viewing.unique_viewers_per_minute(market["behavior"], market["catalog"])))
    assert got == [(10, at(9, 58), 2), (10, at(10, 0), 1), (20, at(10, 15, day=9), 1)]
    (avg,) = rows(viewing.unique_viewers_average(market["behavior"], market["catalog"]))[0]
    assert avg == pytest.approx(4 / 3)


def test_most_viewed_hour_of_day_counts_any_date(market):
    got = rows(viewing.most_viewed_hour_of_day(market["behavior"], market["catalog"], AS_OF))
    assert got == [(10, "Lamp", 1, "North", 1), (20, "Desk", 2, "South", 1)]


def test_most_viewed_trailing_hour_crosses_clock_hour(market):
    got = rows(viewing.most_viewed_trailing_hour(market["behavior"], market["catalog"], AS_OF))
    assert got == [(10, "Lamp", 1, "North", 4)]


def test_most_viewed_by_shop_ranks_without_ties(market):
    got = rows(viewing.most_viewed_by_shop(market["behavior"], market["catalog"], AS_OF))
    assert sorted(got) == [(1, 1, 10, "Lamp", "North", 1), (2, 1, 20, "Desk", "South", 1)]


def test_view_count_rollup_levels_add_up(market):
    got = rows(viewing.view_count_rollup(market["behavior"], market["catalog"]))
    totals = {p: c for p, m, c in got if m is None}
    for product, total in totals.items():
        assert sum(c for p, m, c in got if p == product and m is not None) == total
    assert totals == {10: 4, 20: 1}


def test_views_before_purchase_excludes_same_minute(market):
    got = sorted(rows(conversion.views_before_purchase_counts(market["behavior"], market["orders"])))
    assert got == [(1, 10, at(10, 0), 2), (2, 10, at(10, 0), 1)]
    assert rows(conversion.median_views_before_purchase(market["behavior"], market["orders"])) == [(1.0,)]
    approx = rows(conversion.approx_median_views_before_purchase(market["behavior"], market["orders"]))
    assert approx[0][0] in (1.0, 2.0)


def test_median_is_lower_median_and_zero_when_empty(spark):
    events = behavior(
        spark, [("file", 1, "click", 7, at(9, m)) for m in range(4)] + [("file", 2, "click", 7, at(9, 0))]
    )
    buys = orders(
        spark,
        [
            order(1, 1, 7, 1, at(9, 1), 1, 1),  # 1 view before
            order(2, 1, 7, 1, at(9, 2), 1, 1),  # 2 views before
            order(3, 1, 7, 1, at(9, 3), 1, 1),  # 3 views before
            order(4, 1, 7, 1, at(9, 5), 1, 1),  # 4 views before
        ],
    )
    assert rows(conversion.median_views_before_purchase(events, buys)) == [(2.0,)]
    assert rows(conversion.median_views_before_purchase(events, buys, shop_id=0)) == [(0.0,)]


def test_two_orders_in_one_minute_double_the_count(spark):
    events = behavior(spark, [("file", 1, "click", 7, at(9, 0))])
    buys = orders(spark, [order(1, 1, 7, 1, at(9, 5, 1), 1, 1), order(2, 1, 7, 1, at(9, 5, 30), 2, 1)])
    assert rows(conversion.views_before_purchase_counts(events, buys)) == [(1, 7, at(9, 5), 2)]
    by_shop = sorted(rows(conversion.median_views_by_shop(events, buys)))
    assert by_shop == [(1, 1.0), (2, 1.0)]


def test_oversold_per_order_does_not_clamp_negative_stock(market):
    assert rows(stock.oversold_units(market["order_stock"])) == [(8,)]
    short = sorted(rows(stock.oversold_orders(market["order_stock"])))
    assert [(r[0], r[5]) for r in short] == [(3, 7), (4, 1)]
    assert rows(stock.oversold_units(market["order_stock"], shop_id=2)) == [(7,)]
    assert rows(stock.oversold_units(market["order_stock"], shop_id=0)) == [(None,)]


def test_oversold_cumulative_counts_missing_stock_as_zero(market):
    current = dimensions.current_stock(market["stock"])
    assert rows(stock.oversold_cumulative(market["orders"], current)) == [(3, 12)]
    per_product = sorted(rows(stock.sales_with_stock(market["orders"], current)))
    assert per_product == [(10, 9, 3, 6), (20, 5, -2, 5), (30, 1, None, 1)]


def test_price_monitor_unweighted_mean_and_strict_bound(market):
    got = rows(pricing.price_monitor(market["history"], date(2024, 3, 11), 24, 10))
    assert [(r[2], r[5], r[6], r[7]) for r in got] == [("Lamp", 60.0, 80.0, 20.0)]
    assert rows(pricing.price_monitor(market["history"], date(2024, 3, 11), 24, 25)) == []


def test_price_monitor_raising_pct_only_removes_rows(market):
    ids = [
        {r[0] for r in rows(pricing.price_monitor(market["history"], date(2024, 3, 11), 24, pct))}
        for pct in (0, 10, 30, 100)
    ]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))


def test_months_before_clamps_to_month_end():
    assert pricing.months_before(date(2024, 3, 31), 1) == date(2024, 2, 29)
    assert pricing.months_before(date(2024, 4, 1), 24) == date(2022, 4, 1)
    assert pricing.months_before(date(2024, 1, 15), 13) == date(2022, 12, 15)


def test_top_deals_break_ties_by_id(spark):
    history = spark.createDataFrame(
        [
            (1, 10, 50, datetime(2024, 3, 1), 1, "A", "S"),
            (2, 10, 150, datetime(2024, 3, 1), 1, "A", "S"),
            (3, 20, 50, datetime(2024, 3, 1), 1, "B", "S"),
            (4, 20, 150, datetime(2024, 3, 1), 1, "B", "S"),
        ],
        "id bigint, product_id bigint, price bigint, purchase_date timestamp, shop_id bigint, name string, shop_name string",
    )
    got = rows(pricing.price_monitor_top_deals(history, date(2024, 4, 1), 24, 0, k=1))
    assert [(r[0], r[1], r[8]) for r in got] == [(1, 1, 50.0)]


def test_dimensions_keep_highest_id(spark):
    shop_df = shops(spark, [(1, 1, "Old"), (5, 1, "New"), (2, None, "Ghost"), (3, 0, None)])
    got = sorted(rows(dimensions.current_shops(shop_df)))
    assert got == [(0, 3, None), (1, 5, "New")]
    assert rows(dimensions.shop_lookup(dimensions.current_shops(shop_df), "Old")) == []
    assert rows(dimensions.shop_lookup(dimensions.current_shops(shop_df), "New")) == [(1, "New")]


def test_sales_mart_does_not_repeat_orders_of_renamed_shops(spark):
    shop_df = shops(spark, [(1, 1, "Old"), (2, 1, "New")])
    order_df = orders(spark, [order(1, 1, 1, 1, at(9, 0), 1, 5), order(2, 1, 1, 1, at(9, 0), None, 5)])
    assert rows(marts.sales_mart(order_df, shop_df).select("id")) == [(1,)]


def test_time_labels_are_utc(spark):
    from shoplens.functions import instant, time_labels

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(*time_labels(instant(datetime(2024, 3, 31, 23, 59, 59)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(row) == ("2024-03-31 23:59:00", "2024-03", "2024")


def test_empty_inputs(spark):
    from shoplens.operators import rewards
    from tests.builders import BEHAVIOR_DDL, ORDER_DDL, SHOP_DDL, STOCK_DDL

    no_orders = spark.createDataFrame([], ORDER_DDL)
    no_shops = spark.createDataFrame([], SHOP_DDL)
    no_events = spark.createDataFrame([], BEHAVIOR_DDL)
    no_stock = spark.createDataFrame([], STOCK_DDL)
    sold = marts.sales_mart(no_orders, no_shops)
    assert rows(sales.units_per_minute(sold)) == []
    assert rows(sales.units_per_minute_average(sold)) == [(None,)]
    assert rows(sales.revenue_per_minute_average(sold)) == [(None,)]
    assert rows(conversion.median_views_before_purchase(no_events, no_orders)) == [(0.0,)]
    assert rows(conversion.approx_median_views_before_purchase(no_events, no_orders)) == [(0.0,)]
    order_stock = marts.order_stock_mart(no_orders, dimensions.current_stock(no_stock))
    assert rows(stock.oversold_units(order_stock)) == [(None,)]
    assert rows(stock.oversold_cumulative(no_orders, dimensions.current_stock(no_stock))) == [(0, None)]
    assert rows(rewards.coupons(no_orders)) == []
    assert rows(rewards.trailing_spend_report(no_orders)) == []
