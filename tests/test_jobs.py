"""Whole jobs over the smallest table folder, checked against the building
blocks they are made of (round trips and brute-force recomputation)."""

import math

import pytest
from pyspark.sql import functions as F

from shoplens.lake import Lake
from shoplens.operators import conversion
from shoplens.plans import dashboard, jobs, replication
from shoplens.sources import log_lines
from shoplens.sources.tables import OPERATIONAL_TABLES, Tables
from shoplens.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_approx_median_is_within_rank_error(spark, tables_dir):
    t = Tables(spark, tables_dir)
    behavior, orders = jobs.staged_behavior(t), t("order_data")
    values = sorted(r.views for r in conversion.views_before_purchase_counts(behavior, orders).collect())
    (approx,) = conversion.approx_median_views_before_purchase(behavior, orders).first()
    n = len(values)
    target = math.ceil(n / 2)
    slack = 0.01 * n
    assert approx in values
    assert sum(v <= approx for v in values) >= target - slack
    assert sum(v >= approx for v in values) >= n - target + 1 - slack


def test_csv_export_round_trips(spark, tables_dir, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    summary = {r.report: r.rows for r in dashboard.report_csv_export(spark, tables_dir, lake).collect()}
    units = spark.read.option("header", True).csv(lake.export("units_per_minute"))
    assert units.columns == ["minute", "quantity"]
    assert summary["units_per_minute"] == units.count() == jobs.units_per_minute(spark, tables_dir).count()
    assert len(list((tmp_path / "lake" / "exports" / "total_excess_sales").glob("part-*.csv"))) == 1
    assert summary["shop_dashboard_summary"] == dashboard.shop_dashboard_summary(spark, tables_dir).count()


def test_page_refresh_hands_over_every_report(spark, tables_dir):
    page = dashboard.dashboard_refresh(spark, tables_dir, shop_id=2)
    counts = {r.report: r["count"] for r in page.groupBy("report").count().collect()}
    assert counts["units_per_minute"] == jobs.units_per_minute(spark, tables_dir, shop_id=2).count()
    assert counts["price_monitor"] == jobs.price_monitor(spark, tables_dir).count()
    assert set(counts) >= {"units_per_minute_average", "median_views_before_purchase", "oversold_units"}


def test_shop_summary_matches_single_shop_reports(spark, tables_dir):
    summary = {r.shop_id: r for r in dashboard.shop_dashboard_summary(spark, tables_dir).collect()}
    for shop_id in list(summary)[:3]:
        row = summary[shop_id]
        (avg,) = jobs.units_per_minute_average(spark, tables_dir, shop_id).first()
        if avg is None:
            assert row.avg_units_per_minute is None
        else:
            assert row.avg_units_per_minute == pytest.approx(avg)
        (median,) = jobs.median_views_before_purchase(spark, tables_dir, shop_id).first()
        assert row.median_views == median
        (oversold,) = jobs.oversold_units(spark, tables_dir, shop_id).first()
        assert row.oversold_units == oversold


def test_mart_refresh_writes_the_marts(spark, tables_dir, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = {r.mart: r.rows for r in dashboard.refresh_all_marts(spark, tables_dir, lake).collect()}
    assert rows["sales_mart"] == jobs.sales_rows(Tables(spark, tables_dir)).count()
    assert rows["views_mart"] == jobs.views_rows(Tables(spark, tables_dir)).count()
    assert len(rows) == 7


def test_extractor_cycle_copies_every_table_once(spark, tables_dir, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    first = {r.table_name: r.appended_rows for r in replication.replicate_all_sources(spark, tables_dir, lake).collect()}
    again = {r.table_name: r.appended_rows for r in replication.replicate_all_sources(spark, tables_dir, lake).collect()}
    t = Tables(spark, tables_dir)
    assert first == {name: t(name).count() for name in OPERATIONAL_TABLES}
    assert set(again.values()) == {0}


def test_app_log_stream_equals_batch_intake(spark, tables_dir):
    streamed = {(r.kind, r.outcome): r.rows for r in stream_jobs.app_log_file_stream(spark, tables_dir).collect()}
    lines = Tables(spark, tables_dir)("app_log_lines")
    for kind in log_lines.APP_LOG_KINDS:
        classified = log_lines.classify_app_log_lines(lines, kind)
        assert streamed[(kind, "parsed")] == classified.where(F.col("reason").isNull()).count()
        assert streamed.get((kind, "rejected"), 0) == classified.where(F.col("reason").isNotNull()).count()
    rejects = jobs.app_log_rejects(spark, tables_dir)
    assert rejects.count() == sum(v for (k, o), v in streamed.items() if o == "rejected")


def test_page_refresh_by_name_equals_by_id(spark, tables_dir):
    from collections import Counter

    shops = {r.shop_id: r.shop_name for r in jobs.current_shops(spark, tables_dir).collect()}
    names = Counter(shops.values())
    shop_id = next(i for i, n in shops.items() if n is not None and names[n] == 1 and i != 0)
    by_id = Counter(tuple(r) for r in dashboard.dashboard_refresh(spark, tables_dir, shop_id=shop_id).collect())
    by_name = Counter(
        tuple(r) for r in dashboard.dashboard_refresh(spark, tables_dir, shop_name=shops[shop_id]).collect()
    )
    assert by_id == by_name
