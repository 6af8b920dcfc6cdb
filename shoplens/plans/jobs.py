"""Batch jobs: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``tables_dir`` is a folder of input tables (see :mod:`shoplens.sources.tables`).
Report jobs build the mart they need inline, so the report's filters reach the
Parquet scans in one plan.  Jobs whose product is a stored table write it into
a fresh :class:`~shoplens.lake.Lake` under the session's shared folder and
return the stored rows.  Reports over views can read the staged behaviour table of
a ``lake`` instead of parsing the raw inputs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoplens.lake import Lake, materialize
from shoplens.operators import (
    consumers as consumer_ops,
    conversion,
    dimensions,
    feeds,
    marts,
    pricing,
    recovery,
    restocking,
    rewards,
    sales,
    stock,
    viewing,
    visits,
)
from shoplens.operators.staging import stage_behavior_log
from shoplens.plans import intake, view_counts
from shoplens.sources import log_lines, purchase_queue, webhook
from shoplens.sources.tables import Tables

#: Default instants of the dashboard when no clock is passed in.
DEFAULT_VIEW_AS_OF = datetime(2024, 3, 31, 23, 59, 59)
DEFAULT_FORECAST_AS_OF = datetime(2024, 3, 25)
DEFAULT_MONITOR_AS_OF = date(2024, 4, 1)
DEFAULT_CONSUMER_AS_OF = date(2024, 4, 1)


# ---------------------------------------------------------------- building blocks


def staged_behavior(
    t: Tables, lake: Lake | None = None, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """File-borne and webhook-borne behaviour events: read from the staged table of
    ``lake``, only the days from ``since`` to ``until``, or parsed from the raw tables."""
    if lake is not None:
        return intake.read_behavior_log(t.spark, lake, since, until).drop("batch")
    files = log_lines.parsed_behavior_lines(log_lines.classify_behavior_lines(t("behavior_lines")))
    hooks = webhook.parsed_behavior_messages(
        webhook.classify_behavior_messages(t("behavior_messages"))
    )
    return stage_behavior_log(files, hooks)


def click_rows(t: Tables, lake: Lake | None) -> DataFrame:
    """Clicks to rank products by: the counts of ``lake``, or events parsed from the raw tables."""
    if lake is not None:
        return viewing.counted_clicks(view_counts.hourly_views(t.spark, lake))
    return staged_behavior(t)


def sales_rows(t: Tables) -> DataFrame:
    """The sales mart as a plan: orders of registered shops."""
    return marts.sales_mart(t("order_data"), t("shop_data"))


def catalog_rows(t: Tables) -> DataFrame:
    """The catalog mart as a plan: current listings of registered shops."""
    return marts.catalog_mart(
        dimensions.current_products(t("product_data")), dimensions.current_shops(t("shop_data"))
    )


def views_rows(t: Tables) -> DataFrame:
    """The views mart as a plan: behaviour events on catalogued products."""
    return marts.views_mart(staged_behavior(t), catalog_rows(t))


def order_stock_rows(t: Tables) -> DataFrame:
    """The order-stock mart as a plan: orders beside their product's current stock."""
    return marts.order_stock_mart(t("order_data"), dimensions.current_stock(t("stock_data")))


def price_history_rows(t: Tables) -> DataFrame:
    """The price-history mart as a plan: orders with listing and shop names."""
    return marts.price_history_mart(
        t("order_data"),
        dimensions.current_shops(t("shop_data")),
        dimensions.current_products(t("product_data")),
    )


# ---------------------------------------------------------------- dimensions


def current_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per shop: shop_id, id, shop_name."""
    return dimensions.current_shops(Tables(spark, tables_dir)("shop_data")).select(
        "shop_id", "id", "shop_name"
    )


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current listing per product: product_id, id, name, price, shop_id."""
    return dimensions.current_products(Tables(spark, tables_dir)("product_data")).select(
        "product_id", "id", "name", "price", "shop_id"
    )


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current stock row per product: product_id, id, quantity, shop_id."""
    return dimensions.current_stock(Tables(spark, tables_dir)("stock_data")).select(
        "product_id", "id", "quantity", "shop_id"
    )


def shop_lookup(spark: SparkSession, tables_dir: str, shop_name: str = "All") -> DataFrame:
    """Shops for the picker; a name other than 'All' resolves to its shop ids."""
    shops = dimensions.current_shops(Tables(spark, tables_dir)("shop_data"))
    return dimensions.shop_lookup(shops, shop_name)


# ---------------------------------------------------------------- marts


def _stored_mart(spark: SparkSession, name: str, rows: DataFrame, lake: Lake | None) -> DataFrame:
    lake = lake or Lake.fresh(spark, name)
    return materialize(rows, lake.processed(name))


def sales_mart(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Orders of registered shops, written as a processed table."""
    return _stored_mart(spark, "sales_mart", sales_rows(Tables(spark, tables_dir)), lake)


def catalog_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings of registered shops with the shop name."""
    return catalog_rows(Tables(spark, tables_dir))


def views_mart(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Behaviour events on catalogued products, written as a processed table."""
    return _stored_mart(spark, "views_mart", views_rows(Tables(spark, tables_dir)), lake)


def view_purchase_mart(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """View and later-minute purchase pairs, written as a processed table."""
    t = Tables(spark, tables_dir)
    rows = marts.view_purchase_mart(staged_behavior(t), t("order_data"))
    return _stored_mart(spark, "view_purchase_mart", rows, lake)


def order_stock_mart(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Orders beside their product's current stock, written as a processed table."""
    return _stored_mart(spark, "order_stock_mart", order_stock_rows(Tables(spark, tables_dir)), lake)


def price_history_mart(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Orders with listing and shop names, written as a processed table."""
    rows = price_history_rows(Tables(spark, tables_dir))
    return _stored_mart(spark, "price_history_mart", rows, lake)


# ---------------------------------------------------------------- sales reports


def units_per_minute(spark: SparkSession, tables_dir: str, shop_id: int | None = None) -> DataFrame:
    """Units bought per UTC minute, optionally for one shop."""
    return sales.units_per_minute(sales_rows(Tables(spark, tables_dir)), shop_id)


def units_per_minute_average(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None
) -> DataFrame:
    """Mean units per minute over minutes with orders."""
    return sales.units_per_minute_average(sales_rows(Tables(spark, tables_dir)), shop_id)


def revenue_per_minute(spark: SparkSession, tables_dir: str, shop_id: int | None = None) -> DataFrame:
    """Quantity times price summed per UTC minute, optionally for one shop."""
    return sales.revenue_per_minute(sales_rows(Tables(spark, tables_dir)), shop_id)


def revenue_per_minute_average(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None
) -> DataFrame:
    """Mean revenue per minute over minutes with orders."""
    return sales.revenue_per_minute_average(sales_rows(Tables(spark, tables_dir)), shop_id)


def revenue_per_minute_price_as_total(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None
) -> DataFrame:
    """Line prices summed per minute (price taken as the line total)."""
    return sales.revenue_price_as_total(sales_rows(Tables(spark, tables_dir)), shop_id)


def units_per_minute_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per (shop, minute) for every shop at once."""
    return sales.units_per_minute_by_shop(sales_rows(Tables(spark, tables_dir)))


def revenue_per_minute_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per (shop, minute) for every shop at once."""
    return sales.revenue_per_minute_by_shop(sales_rows(Tables(spark, tables_dir)))


# ---------------------------------------------------------------- view reports


def unique_viewers_per_minute(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None, lake: Lake | None = None
) -> DataFrame:
    """Distinct viewers per product and minute, optionally for one shop."""
    t = Tables(spark, tables_dir)
    return viewing.unique_viewers_per_minute(staged_behavior(t, lake), catalog_rows(t), shop_id)


def unique_viewers_average(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None, lake: Lake | None = None
) -> DataFrame:
    """Mean distinct viewers over (product, minute) pairs with views."""
    t = Tables(spark, tables_dir)
    return viewing.unique_viewers_average(staged_behavior(t, lake), catalog_rows(t), shop_id)


def unique_viewers_by_shop(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct viewers per (shop, product, minute) for every shop."""
    t = Tables(spark, tables_dir)
    return viewing.unique_viewers_by_shop(staged_behavior(t, lake), catalog_rows(t))


def most_viewed_hour_of_day(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_VIEW_AS_OF,
    shop_id: int | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Products ranked by clicks in the clock hour of ``as_of`` on any date."""
    t = Tables(spark, tables_dir)
    return viewing.most_viewed_hour_of_day(click_rows(t, lake), catalog_rows(t), as_of, shop_id)


def most_viewed_trailing_hour(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_VIEW_AS_OF,
    shop_id: int | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Products ranked by clicks in the hour before ``as_of``."""
    t = Tables(spark, tables_dir)
    behavior = staged_behavior(t, lake, as_of - timedelta(hours=1), as_of)
    return viewing.most_viewed_trailing_hour(behavior, catalog_rows(t), as_of, shop_id)


def most_viewed_by_shop(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_VIEW_AS_OF,
    k: int | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Each shop's hour-of-day ranking, ranks 1..k without ties."""
    t = Tables(spark, tables_dir)
    return viewing.most_viewed_by_shop(click_rows(t, lake), catalog_rows(t), as_of, k)


def most_viewed_all_time(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None, lake: Lake | None = None
) -> DataFrame:
    """Products ranked by all their clicks."""
    t = Tables(spark, tables_dir)
    return viewing.most_viewed_all_time(click_rows(t, lake), catalog_rows(t), shop_id)


def view_count_rollup(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clicks per (product, minute) and per product."""
    t = Tables(spark, tables_dir)
    return viewing.view_count_rollup(staged_behavior(t, lake), catalog_rows(t))


def hourly_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per product and UTC hour, stored in a new lake as scheduled runs keep them."""
    lake = Lake.fresh(spark, "hourly_views")
    stage_behavior_log_job(spark, tables_dir, lake)
    view_counts.count_new_views(spark, lake)
    return view_counts.hourly_views(spark, lake)


def user_sessions(
    spark: SparkSession, tables_dir: str, gap: timedelta = visits.VISIT_GAP, lake: Lake | None = None
) -> DataFrame:
    """Each user's visits: when, how many actions and products, and the order lines that came of them."""
    t = Tables(spark, tables_dir)
    stored = Lake.fresh(spark, "visits").processed("activity")
    return visits.visits(materialize(visits.activity(staged_behavior(t, lake), gap), stored), t("order_data"), gap)


# ---------------------------------------------------------------- views before purchase


def views_before_purchase_counts(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None, lake: Lake | None = None
) -> DataFrame:
    """Views before each purchase minute per user and product."""
    t = Tables(spark, tables_dir)
    return conversion.views_before_purchase_counts(staged_behavior(t, lake), t("order_data"), shop_id)


def median_views_before_purchase(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None, lake: Lake | None = None
) -> DataFrame:
    """Observed lower median of views before a purchase (0.0 if none)."""
    t = Tables(spark, tables_dir)
    return conversion.median_views_before_purchase(staged_behavior(t, lake), t("order_data"), shop_id)


def approx_median_views_before_purchase(
    spark: SparkSession, tables_dir: str, shop_id: int | None = None, lake: Lake | None = None
) -> DataFrame:
    """Median of views before a purchase within 1 % rank error."""
    t = Tables(spark, tables_dir)
    return conversion.approx_median_views_before_purchase(staged_behavior(t, lake), t("order_data"), shop_id)


def median_views_by_shop(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Lower median of views before a purchase per order shop."""
    t = Tables(spark, tables_dir)
    return conversion.median_views_by_shop(staged_behavior(t, lake), t("order_data"))


def product_conversion(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per product: distinct viewers, buyers, and viewers who later bought."""
    t = Tables(spark, tables_dir)
    return conversion.product_conversion(staged_behavior(t, lake), t("order_data"))


# ---------------------------------------------------------------- stock


def oversold_units(spark: SparkSession, tables_dir: str, shop_id: int | None = None) -> DataFrame:
    """Units sold beyond current stock, order by order, optionally for one shop."""
    return stock.oversold_units(order_stock_rows(Tables(spark, tables_dir)), shop_id)


def oversold_orders(spark: SparkSession, tables_dir: str, shop_id: int | None = None) -> DataFrame:
    """Orders exceeding their product's current stock, with the shortfall."""
    return stock.oversold_orders(order_stock_rows(Tables(spark, tables_dir)), shop_id)


def oversold_units_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold beyond stock per order shop."""
    return stock.oversold_units_by_shop(order_stock_rows(Tables(spark, tables_dir)))


def oversold_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold and units sold beyond stock, product totals against stock."""
    t = Tables(spark, tables_dir)
    return stock.oversold_cumulative(t("order_data"), dimensions.current_stock(t("stock_data")))


def restock_forecast(
    spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_FORECAST_AS_OF
) -> DataFrame:
    """Units each product should sell in the week from ``as_of``, and how many of them its stock lacks."""
    t = Tables(spark, tables_dir)
    return restocking.restock_forecast(t("order_data"), dimensions.current_stock(t("stock_data")), as_of)


def units_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product over all orders."""
    return stock.units_per_product(Tables(spark, tables_dir)("order_data"))


def sales_with_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: units sold, current stock and units beyond it."""
    t = Tables(spark, tables_dir)
    return stock.sales_with_stock(t("order_data"), dimensions.current_stock(t("stock_data")))


# ---------------------------------------------------------------- price monitor


def price_monitor(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = DEFAULT_MONITOR_AS_OF,
    months: int = 24,
    pct: float = 0,
) -> DataFrame:
    """Sales more than ``pct`` percent below their product's recent mean price."""
    return pricing.price_monitor(price_history_rows(Tables(spark, tables_dir)), as_of, months, pct)


def price_monitor_top_deals(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = DEFAULT_MONITOR_AS_OF,
    months: int = 24,
    pct: float = 0,
    k: int = 10,
) -> DataFrame:
    """The ``k`` deepest discounts of the price monitor, ranked."""
    rows = price_history_rows(Tables(spark, tables_dir))
    return pricing.price_monitor_top_deals(rows, as_of, months, pct, k)


# ---------------------------------------------------------------- consumers


def consumers_over_age(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = DEFAULT_CONSUMER_AS_OF,
    threshold: int = 30,
    lake: Lake | None = None,
) -> DataFrame:
    """Consumers older than ``threshold``; the result overwrites its table."""
    rows = consumer_ops.consumers_over_age(Tables(spark, tables_dir)("consumer_data"), as_of, threshold)
    lake = lake or Lake.fresh(spark, "consumers_over_age")
    return materialize(rows, lake.processed("consumers_over_age"))


# ---------------------------------------------------------------- rewards


def trailing_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase's trailing spend per reward rule, without resets."""
    return rewards.trailing_spend_report(Tables(spark, tables_dir)("order_data"))


def _stored_coupons(spark: SparkSession, tables_dir: str, rules, lake: Lake | None):
    lake = lake or Lake.fresh(spark, "coupons")
    found = rewards.coupons(Tables(spark, tables_dir)("order_data"), rules)
    stored = materialize(found, lake.processed("coupons"))
    messages = feeds.coupon_messages(stored)
    messages.select("message").write.mode("overwrite").text(lake.outbox("coupons"))
    return stored, messages


def coupon_backfill(
    spark: SparkSession,
    tables_dir: str,
    rules=rewards.DEFAULT_RULES,
    lake: Lake | None = None,
) -> DataFrame:
    """Coupons over the stored orders; each is also written as a reward message."""
    stored, _ = _stored_coupons(spark, tables_dir, rules, lake)
    return stored.select("shop_id", "user_id", "order_id", "coupon_time")


def coupon_messages(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Reward messages of the default-rule coupons, written to the coupon outbox."""
    _, messages = _stored_coupons(spark, tables_dir, rewards.DEFAULT_RULES, lake)
    return messages


def coupon_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupons the stored orders earn beside those the purchase messages led to."""
    t = Tables(spark, tables_dir)
    purchases = purchase_queue.parsed_purchase_messages(
        purchase_queue.classify_purchase_messages(t("purchase_messages"))
    )
    return rewards.coupon_reconciliation(t("order_data"), purchases)


# ---------------------------------------------------------------- exports


def order_feed_export(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Orders as purchase messages, written as text in one folder per queue."""
    lake = lake or Lake.fresh(spark, "order_feed")
    feed = materialize(feeds.order_feed(Tables(spark, tables_dir)("order_data")), lake.processed("order_feed"))
    feed.select("queue", "body").write.mode("overwrite").partitionBy("queue").text(
        lake.outbox("purchase_feed")
    )
    return feed


# ---------------------------------------------------------------- intake


def _stage_behavior_source(rows: DataFrame, source: str, lake: Lake, outcome: str) -> DataFrame:
    """Load one source into the staged behaviour table, in place of an earlier load."""
    intake.write_behavior_log(rows, source, lake, 0)
    return intake.read_behavior_source(source, lake, rows, outcome)


def ingest_behavior_log_files(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed UI-action rows, loaded into the staged behaviour table; malformed lines
    land in its quarantine partition."""
    rows = intake.behavior_file_intake(Tables(spark, tables_dir)("behavior_lines"))
    lake = lake or Lake.fresh(spark, "behavior_log_files")
    return _stage_behavior_source(rows, "file", lake, intake.PARSED).select(log_lines.BEHAVIOR_COLUMNS)


def behavior_log_rejects(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """UI-action log lines that did not parse, with the reason."""
    rows = intake.behavior_file_intake(Tables(spark, tables_dir)("behavior_lines"))
    lake = lake or Lake.fresh(spark, "behavior_log_files")
    return _stage_behavior_source(rows, "file", lake, intake.REJECTED).select(log_lines.REJECT_COLUMNS)


def ingest_behavior_webhook(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed behaviour rows from valid webhook posts, loaded into the staged behaviour table."""
    rows = intake.behavior_webhook_intake(Tables(spark, tables_dir)("behavior_messages"))
    lake = lake or Lake.fresh(spark, "behavior_webhook")
    return _stage_behavior_source(rows, "webhook", lake, intake.PARSED).select(webhook.WEBHOOK_COLUMNS)


def behavior_webhook_rejects(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Webhook posts that cannot become behaviour rows, with the reason."""
    rows = intake.behavior_webhook_intake(Tables(spark, tables_dir)("behavior_messages"))
    lake = lake or Lake.fresh(spark, "behavior_webhook")
    return _stage_behavior_source(rows, "webhook", lake, intake.REJECTED).select(webhook.WEBHOOK_REJECT_COLUMNS)


def recover_rejected_actions(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Actions mended from rejected lines and posts, written as a table of their own.  The
    rejects stay in quarantine, and a second run replaces the table of the first."""
    lake = lake or Lake.fresh(spark, "recovered_actions")
    t = Tables(spark, tables_dir)
    lines = _stage_behavior_source(intake.behavior_file_intake(t("behavior_lines")), "file", lake, intake.REJECTED)
    posts = _stage_behavior_source(
        intake.behavior_webhook_intake(t("behavior_messages")), "webhook", lake, intake.REJECTED
    )
    return materialize(recovery.recovered_actions(lines, posts), lake.staging("recovered_actions"))


def stage_behavior_log_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """All behaviour events of the input tables, written as the staged behaviour table.
    A second run replaces the first; a lake that streams fill is theirs alone."""
    lake = lake or Lake.fresh(spark, "behavior_log")
    t = Tables(spark, tables_dir)
    intake.write_behavior_log(intake.behavior_file_intake(t("behavior_lines")), "file", lake, 0)
    intake.write_behavior_log(intake.behavior_webhook_intake(t("behavior_messages")), "webhook", lake, 0)
    return intake.read_behavior_log(spark, lake).drop("batch")


def _load_app_logs(
    spark: SparkSession, tables_dir: str, lake: Lake, outcome: str, kinds: tuple[str, ...] = log_lines.APP_LOG_KINDS
) -> DataFrame:
    rows = intake.app_log_intake(Tables(spark, tables_dir)("app_log_lines"), kinds)
    intake.write_intake(rows, intake.app_log_path(lake), ("kind", "outcome"))
    return intake.read_partition(intake.app_log_path(lake), rows, outcome=outcome)


def _ingest_app_log(spark: SparkSession, tables_dir: str, kind: str, lake: Lake | None) -> DataFrame:
    lake = lake or Lake.fresh(spark, f"{kind}_log_files")
    rows = _load_app_logs(spark, tables_dir, lake, intake.PARSED, (kind,))
    return rows.where(rows.kind == kind).select(log_lines.APP_LOG_COLUMNS[kind])


def ingest_audit_log_files(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed audit rows from audit log lines."""
    return _ingest_app_log(spark, tables_dir, "audit", lake)


def ingest_failure_log_files(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed failure rows from failure log lines."""
    return _ingest_app_log(spark, tables_dir, "failure", lake)


def failure_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per component, severity and UTC hour."""
    lines = log_lines.classify_app_log_lines(Tables(spark, tables_dir)("app_log_lines"), "failure")
    return log_lines.failures_per_hour(log_lines.parsed_app_log_lines(lines, "failure"))


def ingest_debug_log_files(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed debug rows from debug log lines."""
    return _ingest_app_log(spark, tables_dir, "debug", lake)


def _load_purchases(spark: SparkSession, tables_dir: str, lake: Lake, outcome: str) -> DataFrame:
    rows = intake.purchase_intake(Tables(spark, tables_dir)("purchase_messages"))
    intake.write_intake(rows, intake.purchase_path(lake))
    return intake.read_partition(intake.purchase_path(lake), rows, outcome=outcome)


def ingest_purchase_queue(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Typed purchases from valid purchase-queue messages."""
    lake = lake or Lake.fresh(spark, "purchase_queue")
    return _load_purchases(spark, tables_dir, lake, intake.PARSED).select(purchase_queue.PURCHASE_COLUMNS)


def purchase_queue_rejects(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Purchase messages the reward rule cannot use, with the reason."""
    lake = lake or Lake.fresh(spark, "purchase_queue")
    return _load_purchases(spark, tables_dir, lake, intake.REJECTED).select(purchase_queue.PURCHASE_REJECT_COLUMNS)


def app_log_rejects(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Audit, failure and debug lines that did not parse: kind, file_name,
    line_no, the line as stored and the reason."""
    lake = lake or Lake.fresh(spark, "app_log_files")
    rows = _load_app_logs(spark, tables_dir, lake, intake.REJECTED)
    return rows.select("kind", "file_name", "line_no", "line", "reason")
