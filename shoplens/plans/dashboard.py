"""Dashboard jobs: per-shop summary, page refresh, mart refresh, CSV export."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import minute_floor
from shoplens.lake import Lake, materialize
from shoplens.operators import conversion, dimensions, marts, pricing, sales, stock, viewing
from shoplens.operators.staging import row_count
from shoplens.plans import cycles, jobs, replication
from shoplens.plans.jobs import DEFAULT_MONITOR_AS_OF, DEFAULT_VIEW_AS_OF
from shoplens.sources.tables import Tables


def shop_dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current shop with the dashboard's headline numbers, each
    computed as if the dashboard were filtered to that shop.  Every number is
    a per-shop aggregate joined to the shop list, so the job costs one pass
    per report, not one per shop."""
    t = Tables(spark, tables_dir)
    shops = dimensions.current_shops(t("shop_data")).select("shop_id", "shop_name")
    # One pass over the orders: per (shop, minute) sums, with undated orders in
    # a null minute that counts toward the totals but not the averages.
    minutes = jobs.sales_rows(t).groupBy(
        "shop_id",
        F.when(F.col("purchase_date").isNotNull(), minute_floor("purchase_date")).alias("minute"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(sales.line_revenue()).alias("revenue"),
    )
    dated = F.col("minute").isNotNull()
    totals = minutes.groupBy("shop_id").agg(
        F.sum("lines").alias("order_lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.avg(F.when(dated, F.col("units"))).cast("double").alias("avg_units_per_minute"),
        F.avg(F.when(dated, F.col("revenue"))).cast("double").alias("avg_revenue_per_minute"),
    )
    oversold = stock.oversold_units_by_shop(jobs.order_stock_rows(t)).withColumnRenamed(
        "total_excess_sales", "oversold_units"
    )
    medians = conversion.median_views_by_shop(jobs.staged_behavior(t), t("order_data"))
    summary = (
        shops.join(totals, "shop_id", "left")
        .join(oversold, "shop_id", "left")
        .join(medians, "shop_id", "left")
    )
    return summary.select(
        "shop_id",
        "shop_name",
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
        F.col("units").cast("bigint"),
        F.col("revenue").cast("bigint"),
        "avg_units_per_minute",
        "avg_revenue_per_minute",
        F.col("oversold_units").cast("bigint"),
        F.coalesce("median_views", F.lit(0.0)).alias("median_views"),
    )


def _as_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")
    )


def _parsed_once(t: Tables, lake: Lake) -> DataFrame:
    """The behaviour events of the raw tables, stored for several reports."""
    return materialize(jobs.staged_behavior(t), lake.staging("parsed_behavior"))


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    shop_id: int | None = None,
    as_of: datetime = DEFAULT_VIEW_AS_OF,
    monitor_as_of: date = DEFAULT_MONITOR_AS_OF,
    months: int = 24,
    pct: float = 0,
    shop_name: str | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """One page load: the six reports and the price monitor for one shop (or
    all shops), handed over as ``(report, row)`` with each result row as JSON.

    The shop is chosen by id, or by name as the page's picker does
    (``shop_name``; 'All' means every shop).  A name is resolved through the
    shop lookup and applied as semi-joins on the marts, so nothing goes through
    the driver.  Behaviour events come from the staged table of ``lake``, or are
    parsed once for all reports.
    """
    t = Tables(spark, tables_dir)
    sold = jobs.sales_rows(t)
    behavior = jobs.staged_behavior(t, lake) if lake else _parsed_once(t, Lake.fresh(spark, "page"))
    catalog = jobs.catalog_rows(t)
    orders = t("order_data")
    order_stock = jobs.order_stock_rows(t)
    if shop_name is not None and shop_name != "All":
        chosen = dimensions.shop_lookup(dimensions.current_shops(t("shop_data")), shop_name).select("shop_id")
        sold, catalog, orders, order_stock = (
            df.join(chosen, "shop_id", "left_semi") for df in (sold, catalog, orders, order_stock)
        )
    results = [
        ("units_per_minute", sales.sort_by_minute(sales.units_per_minute(sold, shop_id))),
        ("units_per_minute_average", sales.units_per_minute_average(sold, shop_id)),
        ("revenue_per_minute", sales.sort_by_minute(sales.revenue_per_minute(sold, shop_id))),
        ("revenue_per_minute_average", sales.revenue_per_minute_average(sold, shop_id)),
        ("unique_viewers_per_minute", viewing.unique_viewers_per_minute(behavior, catalog, shop_id)),
        ("unique_viewers_average", viewing.unique_viewers_average(behavior, catalog, shop_id)),
        ("most_viewed", viewing.most_viewed_hour_of_day(behavior, catalog, as_of, shop_id)),
        (
            "median_views_before_purchase",
            conversion.median_views_before_purchase(behavior, orders, shop_id),
        ),
        ("oversold_units", stock.oversold_units(order_stock, shop_id)),
        (
            "price_monitor",
            pricing.price_monitor(jobs.price_history_rows(t), monitor_as_of, months, pct),
        ),
    ]
    return reduce(DataFrame.unionByName, [_as_rows(n, df) for n, df in results])


def refresh_all_marts(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """One refresh cycle: stage new operational rows and behaviour events, then
    bring the processed tables up to date (:mod:`shoplens.plans.cycles`).  The
    catalog and the stock levels, one row per product, are written anew.
    Returns mart, rows.  Run it again on the same ``lake`` for the next cycle."""
    lake = lake or Lake.fresh(spark, "refresh")
    cycles.refresh_marts(spark, Tables(spark, tables_dir), lake)
    shops, products, stock_rows = (
        replication.read_staged(spark, lake, name) for name in ("shop_data", "product_data", "stock_data")
    )
    catalog = marts.catalog_mart(dimensions.current_products(products), dimensions.current_shops(shops))
    tables = {name: cycles.read_mart(spark, lake, name) for name in cycles.MARTS}
    tables["catalog_mart"] = materialize(catalog, lake.processed("catalog_mart"))
    tables["current_stock"] = materialize(dimensions.current_stock(stock_rows), lake.processed("current_stock"))
    parts = [
        row_count(stored).select(F.lit(name).alias("mart"), F.col("row_count").alias("rows"))
        for name, stored in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def report_csv_export(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Each report as CSV with a header under ``exports/<report>``.

    Reports of bounded size (one row, or one row per shop) are written as a
    single file.  Series and per-product tables grow with the data, so they are
    written by all tasks in parallel, one part file (with its own header) per
    task, rather than funnelled through one task.  Returns report, rows as read
    back from the exported files.
    """
    lake = lake or Lake.fresh(spark, "report_export")
    t = Tables(spark, tables_dir)
    sold = jobs.sales_rows(t)
    behavior = _parsed_once(t, lake)
    catalog = jobs.catalog_rows(t)
    current = dimensions.current_stock(t("stock_data"))
    bounded = {
        "median_views_before_purchase": conversion.median_views_before_purchase(behavior, t("order_data")),
        "total_excess_sales": stock.oversold_units(jobs.order_stock_rows(t)),
        "oversold_cumulative": stock.oversold_cumulative(t("order_data"), current),
        "shop_dashboard_summary": shop_dashboard_summary(spark, tables_dir),
    }
    growing = {
        "units_per_minute": sales.units_per_minute(sold),
        "revenue_per_minute": sales.revenue_per_minute(sold),
        "unique_viewers_per_minute": viewing.unique_viewers_per_minute(behavior, catalog),
        "view_count_rollup": viewing.view_count_rollup(behavior, catalog),
        "sales_with_stock": stock.sales_with_stock(t("order_data"), current),
    }
    parts = []
    for name, df in [*bounded.items(), *growing.items()]:
        path = lake.export(name)
        out = df.coalesce(1) if name in bounded else df
        out.write.mode("overwrite").option("header", True).csv(path)
        back = spark.read.option("header", True).csv(path)
        parts.append(row_count(back).select(F.lit(name).alias("report"), F.col("row_count").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statement used to check the summary job.
def _summary_sql() -> str:
    from shoplens.operators.conversion import MEDIAN_VIEWS_BY_SHOP_SQL
    from shoplens.operators.dimensions import CURRENT_SHOPS_SQL
    from shoplens.operators.sales import SALES_MART_SQL
    from shoplens.operators.stock import OVERSOLD_UNITS_BY_SHOP_SQL

    return f"""
WITH sales AS ({SALES_MART_SQL}),
totals AS (
  SELECT shop_id, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(quantity * price) AS BIGINT) AS revenue
  FROM sales GROUP BY 1),
minutes AS (
  SELECT shop_id, date_trunc('minute', purchase_date) AS m, sum(quantity) AS q, sum(quantity * price) AS r
  FROM sales WHERE purchase_date IS NOT NULL GROUP BY 1, 2),
averages AS (
  SELECT shop_id, CAST(avg(q) AS DOUBLE) AS avg_units_per_minute,
         CAST(avg(r) AS DOUBLE) AS avg_revenue_per_minute
  FROM minutes GROUP BY 1),
oversold AS ({OVERSOLD_UNITS_BY_SHOP_SQL}),
medians AS ({MEDIAN_VIEWS_BY_SHOP_SQL})
SELECT s.shop_id, s.shop_name, coalesce(t.order_lines, 0) AS order_lines, t.units, t.revenue,
       a.avg_units_per_minute, a.avg_revenue_per_minute, o.total_excess_sales AS oversold_units,
       coalesce(m.median_views, 0.0) AS median_views
FROM ({CURRENT_SHOPS_SQL}) s
LEFT JOIN totals t ON s.shop_id = t.shop_id
LEFT JOIN averages a ON s.shop_id = a.shop_id
LEFT JOIN oversold o ON s.shop_id = o.shop_id
LEFT JOIN medians m ON s.shop_id = m.shop_id
"""


SHOP_DASHBOARD_SUMMARY_SQL = _summary_sql()
