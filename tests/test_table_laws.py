"""Laws that hold on any input, checked on the small table folders (including
the copy with nulls, repeated rows and repeated keys)."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoplens.operators import conversion, dimensions, marts, pricing, rewards, sales, stock
from shoplens.plans import jobs
from shoplens.sources import log_lines, purchase_queue, webhook
from shoplens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, f"{data_root}/{request.param}")


def keyset(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_every_line_is_parsed_or_quarantined_once(tables):
    lines = tables("behavior_lines")
    classified = log_lines.classify_behavior_lines(lines)
    parsed = keyset(log_lines.parsed_behavior_lines(classified), "file_name", "line_no")
    rejected = keyset(log_lines.rejected_lines(classified), "file_name", "line_no")
    assert not parsed & rejected
    assert parsed | rejected == keyset(lines, "file_name", "line_no")


def test_every_message_is_parsed_or_quarantined(tables):
    hooks = webhook.classify_behavior_messages(tables("behavior_messages"))
    total = tables("behavior_messages").count()
    assert (
        webhook.parsed_behavior_messages(hooks).count() + webhook.rejected_behavior_messages(hooks).count()
        == total
    )
    buys = purchase_queue.classify_purchase_messages(tables("purchase_messages"))
    rejected = purchase_queue.rejected_purchase_messages(buys)
    assert purchase_queue.parsed_purchase_messages(buys).count() + rejected.count() == tables(
        "purchase_messages"
    ).count()
    foreign = tables("purchase_messages").where(
        F.col("body").contains('"value"') & F.col("body").contains('"store_id"') & F.col("body").contains('"timestamp"')
    )
    assert foreign.join(rejected, ["queue", "published_at", "body"], "left_anti").count() == 0


def test_sales_mart_is_a_subset_with_unique_ids(tables):
    mart = marts.sales_mart(tables("order_data"), tables("shop_data"))
    ids = [r.id for r in mart.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) <= {r.id for r in tables("order_data").select("id").collect()}


def test_per_shop_series_add_up(tables):
    mart = marts.sales_mart(tables("order_data"), tables("shop_data"))
    by_shop = sales.units_per_minute_by_shop(mart).collect()
    overall = {r.minute: r.quantity for r in sales.units_per_minute(mart).collect()}
    summed = defaultdict(int)
    seen = defaultdict(bool)
    for r in by_shop:
        if r.quantity is not None:
            summed[r.minute] += r.quantity
            seen[r.minute] = True
    assert {m: summed[m] for m in overall if seen[m]} == {m: q for m, q in overall.items() if q is not None}
    for shop_id in {r.shop_id for r in by_shop}:
        mine = sorted((r.minute, r.quantity) for r in by_shop if r.shop_id == shop_id)
        assert mine == sorted(tuple(r) for r in sales.units_per_minute(mart, shop_id).collect())


def test_oversold_by_shop_adds_up(tables):
    order_stock = marts.order_stock_mart(tables("order_data"), dimensions.current_stock(tables("stock_data")))
    total = stock.oversold_units(order_stock).first()[0] or 0
    per_shop = stock.oversold_units_by_shop(order_stock).collect()
    unshopped = stock.oversold_orders(order_stock).where(F.col("shop_id").isNull()).agg(F.sum("shortfall")).first()[0] or 0
    assert sum(r.total_excess_sales for r in per_shop) == total - unshopped
    for r in per_shop:
        assert stock.oversold_units(order_stock, r.shop_id).first()[0] == r.total_excess_sales


def test_cumulative_excess_equals_sum_of_products(tables):
    current = dimensions.current_stock(tables("stock_data"))
    per_product = stock.sales_with_stock(tables("order_data"), current)
    (total,) = stock.oversold_cumulative(tables("order_data"), current).select("excess_units").first()
    assert (per_product.agg(F.sum("excess")).first()[0] or 0) == (total or 0)


def test_median_by_shop_equals_filtered_median(tables, spark):
    behavior = jobs.staged_behavior(tables)
    orders = tables("order_data")
    for r in conversion.median_views_by_shop(behavior, orders).collect():
        (m,) = conversion.median_views_before_purchase(behavior, orders, r.shop_id).first()
        assert m == r.median_views


def test_coupon_triggers_meet_a_rule(tables):
    rules = {"short": (1_500, 3_600), "long": (4_000, 86_400)}
    spend = rewards.trailing_spend(tables("order_data"), rules)
    found = rewards.coupons(tables("order_data"), rules)
    meets = {r.id: r.meets_rule for r in spend.select("id", "meets_rule").collect()}
    fired = [r.order_id for r in found.collect()]
    assert len(fired) == len(set(fired))
    assert all(meets[i] for i in fired)


def test_price_monitor_raising_pct_only_removes_rows(tables):
    history = marts.price_history_mart(
        tables("order_data"),
        dimensions.current_shops(tables("shop_data")),
        dimensions.current_products(tables("product_data")),
    )
    previous = None
    for pct in (0, 5, 20, 60):
        ids = keyset(pricing.price_monitor(history, date(2024, 4, 1), 24, pct), "id")
        if previous is not None:
            assert ids <= previous
        previous = ids
