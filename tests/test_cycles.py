"""Repeated refresh cycles, and reports over views, failures and coupons.

All rows are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens import spans
from shoplens.functions import utc_date
from shoplens.operators import conversion, dimensions, marts, rewards, viewing
from shoplens.plans import cycles, dashboard, intake, jobs, replication, view_counts
from shoplens.sources import log_lines, webhook
from shoplens.sources.tables import Tables, table_schema
from shoplens.streaming import merged_log
from tests.builders import at, behavior, order, orders, shops


def test_a_second_refresh_of_unchanged_tables_changes_no_count(spark, data_root, lake):
    tables = f"{data_root}/sf0.001"
    first = {r.mart: r.rows for r in dashboard.refresh_all_marts(spark, tables, lake).collect()}
    second = {r.mart: r.rows for r in dashboard.refresh_all_marts(spark, tables, lake).collect()}
    assert first == second and first["views_mart"] > 0


def test_conversion_counts_users_once_and_only_in_later_minutes(spark):
    views = behavior(spark, [
        ("file", 1, "click", 5, at(10, 0)), ("webhook", 1, "click", 5, at(10, 0)),
        ("file", 2, "click", 5, at(10, 0, 1)), ("file", 3, "click", 5, None),
        ("file", None, "click", 5, at(9, 0)), ("file", 4, "hover", 5, at(9, 0)), ("file", 1, "click", None, at(9, 0)),
    ])
    bought = orders(spark, [
        order(1, 1, 5, 1, at(10, 1), 1, 10), order(2, 1, 5, 1, at(10, 1), 1, 10),
        order(3, 2, 5, 1, at(10, 0, 59), 1, 10), order(4, 3, 5, 1, at(10, 5), 1, 10), order(5, 9, 6, 0, None, 1, 10),
    ])
    got = {r.product_id: tuple(r)[1:] for r in conversion.product_conversion(views, bought).collect()}
    assert got == {5: (3, 3, 1, pytest.approx(1 / 3)), 6: (0, 1, 0, None)}


def test_failures_are_counted_by_exact_text_and_full_hour(spark):
    lines = [
        "pay,high,m,t,2024-03-20 10:00:00", "pay,high,m,t,2024-03-20 10:59:59.999999", "pay,high,m,t,2024-03-21 10:00:00",
        "Pay,high,m,t,2024-03-20 10:00:00", "pay,high,cut short",
    ]
    rows = spark.createDataFrame([("failure/log_0.txt", i, line) for i, line in enumerate(lines)], table_schema("app_log_lines"))
    parsed = log_lines.parsed_app_log_lines(log_lines.classify_app_log_lines(rows, "failure"), "failure")
    got = sorted(tuple(r) for r in log_lines.failures_per_hour(parsed).collect())
    assert got == [
        ("Pay", "high", at(10, 0, day=20), 1), ("pay", "high", at(10, 0, day=20), 2), ("pay", "high", at(10, 0, day=21), 1),
    ]


def test_reconciliation_lists_missed_and_undue_coupons(spark):
    stored = orders(spark, [order(1, 1, 5, 1, at(10, 0), 1, 60_000), order(2, 2, 5, 1, at(10, 0), 1, 60_000)])
    sent = stored.where("user_id = 1").unionByName(stored.where("user_id = 1")).drop("id")
    got = sorted(tuple(r) for r in rewards.coupon_reconciliation(stored, sent).collect())
    assert got == [(1, 1, at(10, 0), 1, 2), (1, 2, at(10, 0), 1, 0)]


def test_posts_with_text_behind_the_object_are_rejected(spark):
    good = '{"user_author_id": "7", "action": "click", "button_product_id": 5, "date": 1710000000.5}'
    bodies = [good, f" {good}\n", f"{good} garbage", good + good, f"{good},{good}", good.replace('"7"', '"7\\n"'), "", "[]"]
    rows = spark.createDataFrame([(at(10, i), body) for i, body in enumerate(bodies)], "received_at timestamp, body string")
    kept = webhook.parsed_behavior_messages(webhook.classify_behavior_messages(rows))
    assert sorted(r.received_at.minute for r in kept.collect()) == [0, 1]


def _land(spark, folder, table, part, rows):
    spark.createDataFrame(rows, table_schema(table)).write.parquet(f"{folder}/{table}_{part}.parquet")


def _line(user, product, when):
    return f"{user},click,{product},P,form,T,{when}"


def test_cycles_equal_marts_built_once(spark, tmp_path, lake):
    folder = str(tmp_path / "tables")
    tables = Tables(spark, folder)

    def rows(df):
        return sorted(map(str, df.collect()))

    def check():
        orders, shops = tables("order_data"), dimensions.current_shops(tables("shop_data"))
        products, behavior = dimensions.current_products(tables("product_data")), jobs.staged_behavior(tables)
        once = {
            "sales_mart": marts.sales_mart(orders, tables("shop_data")),
            "views_mart": marts.views_mart(behavior, marts.catalog_mart(products, shops)),
            "view_purchase_mart": marts.view_purchase_mart(behavior, orders),
            "order_stock_mart": marts.order_stock_mart(orders, dimensions.current_stock(tables("stock_data"))),
            "price_history_mart": marts.price_history_mart(orders, shops, products),
        }
        cycles.platform_cycle(spark, folder, lake)
        assert rows(view_counts.hourly_views(spark, lake)) == rows(viewing.hourly_views(behavior))
        for name, expected in once.items():
            assert rows(cycles.read_mart(spark, lake, name)) == rows(expected), name
        return {name: len(rows(expected)) for name, expected in once.items()}

    _land(spark, folder, "shop_data", 1, [(1, 1, "North")])
    _land(spark, folder, "product_data", 1, [(1, 5, "Lamp", None, 10, None, 1)])
    _land(spark, folder, "stock_data", 1, [(1, 5, 3, 1)])
    _land(spark, folder, "consumer_data", 1, [])
    _land(spark, folder, "order_data", 1, [order(1, 7, 5, 1, at(10, 5), 1, 10), order(2, 7, 6, 1, at(10, 5), 2, 10)])
    _land(spark, folder, "behavior_messages", 1, [])
    _land(spark, folder, "app_log_lines", 1, [("debug/a.txt", 1, "cut short")])
    _land(spark, folder, "behavior_lines", 1, [
        ("behavior/a.txt", 1, _line(7, 5, "2024-03-10 10:00:00")), ("behavior/a.txt", 2, _line(7, 6, "2024-03-10 10:00:00")),
        ("behavior/a.txt", 3, _line(7, 5, "2024-03-10 10:00:00")), ("behavior/a.txt", 4, "cut short"),
    ])
    assert check()["views_mart"] == 2

    # A shop, a listing and a stock row arrive late; others replace older rows.
    _land(spark, folder, "shop_data", 2, [(2, 2, "Late"), (3, 1, "Renamed")])
    _land(spark, folder, "product_data", 2, [(2, 6, "Chair", None, 10, None, 2)])
    _land(spark, folder, "stock_data", 2, [(2, 5, 9, 1), (3, 6, 1, 2)])
    assert check()["views_mart"] == 3

    # The lamp moves to a shop that is not registered; a view arrives after its order.
    _land(spark, folder, "product_data", 3, [(3, 5, "Lamp", None, 10, None, 9)])
    _land(spark, folder, "order_data", 3, [order(3, 8, 6, 1, at(11, 0), 2, 10)])
    _land(spark, folder, "behavior_lines", 3, [("behavior/b.txt", 1, _line(8, 6, "2024-03-09 10:00:00"))])
    third = check()
    assert third["views_mart"] == 2 and third["view_purchase_mart"] == 4

    counts = {r.table_name: r.row_count for r in cycles.stored_tables(spark, lake).collect()}
    written = spark.read.parquet(lake.path("cycles")).count()
    assert check() == third
    assert counts == {r.table_name: r.row_count for r in cycles.stored_tables(spark, lake).collect()}
    assert written == spark.read.parquet(lake.path("cycles")).count()
    assert counts["user_behavior_log"] == 4 and counts["log_debug"] == 0 and counts["shop_data"] == 3


def test_a_report_over_a_lake_reads_only_the_days_it_needs(spark, data_root, lake):
    folder = f"{data_root}/sf0.001"
    jobs.stage_behavior_log_job(spark, folder, lake)
    staged, parsed = (jobs.most_viewed_all_time(spark, folder, lake=place).collect() for place in (lake, None))
    assert staged == parsed and staged
    lines = Tables(spark, folder)("behavior_lines")
    intake.write_behavior_log(intake.behavior_file_intake(lines), "file", lake, 0, file_rows=200)
    day = intake.read_behavior_log(spark, lake).agg({"date": "max"}).first()[0]
    near, whole = intake.read_behavior_log(spark, lake, day, day), intake.read_behavior_log(spark, lake)
    assert 0 < near.where("source = 'file'").count() < whole.where("source = 'file'").count()
    staged, parsed = (jobs.most_viewed_trailing_hour(spark, folder, day, lake=place).collect() for place in (lake, None))
    assert staged == parsed and staged


def test_staged_files_follow_the_volume_not_the_days(spark, lake):
    # Ten quiet days, one with most of the rows, and rejected lines.
    lines = [("b/1.txt", i, _line(i, 5, f"2024-03-{1 + i % 10:02d} 10:00:00")) for i in range(30)]
    lines += [("b/1.txt", i, _line(i, 5, f"2024-03-15 10:00:{i % 60:02d}")) for i in range(30, 330)]
    lines += [("b/1.txt", i, f"made-up broken line {i}") for i in range(330, 350)]
    rows = intake.behavior_file_intake(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    intake.write_behavior_log(rows.repartition(8), "file", lake, 0, file_rows=100)
    files = lambda: intake.read_behavior_source("file", lake, rows).groupBy(F.input_file_name()).count().collect()
    assert sorted(r[1] for r in files()) == [30, 300]
    planned = spans.plan_spans(rows.withColumn("slot", utc_date("date")), ("outcome",), 100).where("outcome = 'parsed'")
    assert {(r.first_slot.day, r.last_slot.day, r.files) for r in planned.collect()} == {(1, 10, 1), (15, 15, 3)}
    assert intake.read_behavior_source("file", lake, rows, intake.REJECTED).count() == 20
    early = intake.read_behavior_log(spark, lake, until=datetime(2024, 3, 2))
    assert early.count() == 30  # the file with the quiet days, and no other
    intake.write_behavior_log(rows, "file", lake, 0)
    assert [r[1] for r in files()] == [330]


def test_a_load_that_died_is_unseen_and_replaced(spark, lake):
    source = shops(spark, [(1, 1, "a"), (2, 2, "b"), (3, 3, "c")])
    replication.replicate(spark, source.where("id = 1"), "shop_data", lake)
    # What a load leaves that stopped after one of its files.
    source.where("id = 3").write.parquet(f"{lake.staging('shop_data')}/load={1:020d}")
    assert replication.read_staged(spark, lake, "shop_data").count() == 1
    replication.replicate(spark, source, "shop_data", lake)
    assert sorted(r.id for r in replication.read_staged(spark, lake, "shop_data").collect()) == [1, 2, 3]


def test_rankings_read_counts_and_only_the_newest_events(spark, data_root, lake, monkeypatch):
    monkeypatch.setattr(merged_log, "RUNS", 2)
    folder = f"{data_root}/sf0.001"
    part = F.pmod(F.xxhash64("line_no"), F.lit(5))
    lines = Tables(spark, folder)("behavior_lines")
    stage = lambda i: intake.write_behavior_log(intake.behavior_file_intake(lines.where(part == i)), "file", lake, i)
    whole = Tables(spark, folder)
    posts = intake.behavior_webhook_intake(whole("behavior_messages"))
    intake.write_behavior_log(posts, "webhook", lake, 0)
    for i in range(4):
        stage(i)
        view_counts.count_new_views(spark, lake)
    # A refresh that died after writing its counts, then events that none has seen.
    view_counts._counts(lake).write(viewing.hourly_views(jobs.staged_behavior(whole)), 4)
    stage(4)
    newest = intake.read_behavior_log(spark, lake).where(intake.arrived_after({"file": 3, "webhook": 0}))
    opened = {r[0] for r in newest.select(F.input_file_name()).distinct().collect()}
    assert opened and all("source=file/batch=000000000004" in name for name in opened)
    for _ in range(2):
        for job in (jobs.most_viewed_all_time, jobs.most_viewed_hour_of_day, jobs.most_viewed_by_shop):
            for options in ({}, {"shop_id": 1}) if job is not jobs.most_viewed_by_shop else ({},):
                counted, parsed = (list(map(str, job(spark, folder, lake=place, **options).collect())) for place in (lake, None))
                assert sorted(counted) == sorted(parsed) and counted
        view_counts.count_new_views(spark, lake)
