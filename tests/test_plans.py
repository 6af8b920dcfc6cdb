"""Physical plan checks: filters reach the scans, no pair-producing joins, and
Python runs only where the coupon rule needs it."""

import pytest

from shoplens.operators import rewards
from shoplens.plans import dashboard, jobs
from shoplens.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [
        jobs.units_per_minute,
        jobs.unique_viewers_per_minute,
        jobs.most_viewed_hour_of_day,
        jobs.median_views_before_purchase,
        jobs.oversold_units,
        jobs.oversold_cumulative,
        jobs.price_monitor,
        jobs.price_monitor_top_deals,
        jobs.trailing_spend,
        dashboard.shop_dashboard_summary,
    ],
)
def test_no_pairs_and_no_python(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_shop_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_of(jobs.units_per_minute(spark, tables_dir, shop_id=3))
    assert "PushedFilters: [IsNotNull(shop_id), EqualTo(shop_id,3)" in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = plan_of(jobs.units_per_minute(spark, tables_dir))
    assert "ReadSchema: struct<quantity:bigint,purchase_date:timestamp,shop_id:bigint>" in plan
    assert "payment_date" not in plan


def test_only_the_coupon_walk_runs_python(spark, tables_dir):
    plan = plan_of(rewards.coupons(Tables(spark, tables_dir)("order_data")))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
