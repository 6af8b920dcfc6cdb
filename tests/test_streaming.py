"""Streams: several micro-batches, restarts, late dimensions, late events.

All rows are made up for the tests.  Each table lands as numbered Parquet
files in a folder, the way new extracts arrive.
"""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import marts, rewards, sales
from shoplens.operators.staging import stage_behavior_log
from shoplens.plans import intake
from shoplens.sources import log_lines, purchase_queue, webhook
from shoplens.sources.tables import TABLE_COLUMNS, Tables
from shoplens.streaming import coupons as coupon_streams
from shoplens.streaming import ingest, jobs, metrics, pairs
from shoplens.streaming import marts as mart_streams
from shoplens.streaming.runner import run_available

ARROW = {"bigint": pa.int64(), "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC")}


def land(folder, table, part, rows):
    """Write ``rows`` as file ``<table>_<part>.parquet`` of ``folder``."""
    cols = TABLE_COLUMNS[table]
    arrays = [pa.array([r[i] for r in rows], type=ARROW[t]) for i, (_, t) in enumerate(cols)]
    pq.write_table(pa.table(arrays, names=[c for c, _ in cols]), f"{folder}/{table}_{part:03d}.parquet")


EPOCH = datetime(1970, 1, 1)


def t(minute, second=0):
    return datetime(2024, 3, 20, 10, minute, second)


def order_row(id, user, product, qty, when, shop, price):
    return (id, user, product, qty, when, None, None, None, shop, price)


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_log_file_stream_loads_each_file_once(spark, tmp_path, lake):
    logs = tmp_path / "logs" / "behavior"
    logs.mkdir(parents=True)
    (logs / "log_0.txt").write_text("7,click,1,P,form,T,2024-03-20 10:00:00\nbad line\n")
    (logs / "log_2.txt").write_text("8,hover,0,P,form,T,2024-03-20 10:01:00\n")

    def writer():
        lines = log_lines.read_log_files(spark, str(logs), stream=True, maxFilesPerTrigger=1)
        return ingest.behavior_log_stream(intake.behavior_file_intake(lines), "file", lake)

    run_available(writer())
    (logs / "log_5.txt").write_text("9,click,2,P,form,T,2024-03-20 10:02:00\n")
    (logs / "log_6.txt").write_text("8,hover,0,P,form,T,2024-03-20 10:01:00\n")  # log_2 delivered again
    run_available(writer())
    run_available(writer())
    stored = spark.read.parquet(intake.behavior_log_path(lake))
    keys = collect(stored, "file_name", "line_no", "outcome")
    assert keys == [
        ("behavior/log_0.txt", 1, "parsed"),
        ("behavior/log_0.txt", 2, "rejected"),
        ("behavior/log_2.txt", 1, "parsed"),
        ("behavior/log_5.txt", 1, "parsed"),
        ("behavior/log_6.txt", 1, "parsed"),
    ]


def test_sales_mart_stream_repairs_late_shops(spark, tmp_path, lake):
    tables = tmp_path / "tables"
    tables.mkdir()
    land(tables, "shop_data", 1, [(1, 1, "North")])
    land(tables, "order_data", 1, [order_row(1, 1, 5, 1, t(0), 1, 10), order_row(2, 1, 5, 1, t(1), 3, 10)])
    tb = Tables(spark, str(tables))

    def writer():
        return mart_streams.sales_mart_stream(tb.stream("order_data", 1), lambda: tb("shop_data"), lake)

    run_available(writer())
    assert collect(mart_streams.read_sales_mart(spark, lake, tb("shop_data")), "id") == [(1,)]
    land(tables, "shop_data", 2, [(2, 3, "Late shop")])
    assert collect(mart_streams.read_sales_mart(spark, lake, tb("shop_data")), "id") == [(1,), (2,)]
    land(tables, "order_data", 2, [order_row(3, 2, 5, 1, t(2), None, 10), order_row(4, 2, 5, 1, t(0), 1, 10)])
    run_available(writer())
    run_available(writer())
    got = collect(mart_streams.read_sales_mart(spark, lake, tb("shop_data")), "id")
    want = collect(marts.sales_mart(tb("order_data"), tb("shop_data")), "id")
    assert got == want == [(1,), (2,), (4,)]


def test_units_stream_counts_late_orders(spark, tmp_path, lake):
    tables = tmp_path / "tables"
    tables.mkdir()
    land(tables, "shop_data", 1, [(1, 1, "North")])
    land(tables, "order_data", 1, [order_row(1, 1, 5, 2, t(5), 1, 10), order_row(2, 1, 5, 3, t(6), 1, 10)])
    tb = Tables(spark, str(tables))

    def writer():
        return metrics.units_per_minute_stream(tb.stream("order_data", 1), lake)

    run_available(writer())
    land(tables, "order_data", 2, [order_row(3, 1, 5, 4, t(5, 30), 1, 10), order_row(4, 1, 5, 1, t(1), 9, 10)])
    run_available(writer())
    land(tables, "shop_data", 2, [(2, 9, "Registered after its order")])
    units = metrics.read_shop_sums(spark, lake, "units_per_minute", "quantity", tb("shop_data"))
    got = collect(units, "window_start", "quantity")
    want = collect(sales.units_per_minute(marts.sales_mart(tb("order_data"), tb("shop_data"))), "minute", "quantity")
    assert got == want == [(t(1), 1), (t(5), 6), (t(6), 3)]


def test_view_and_purchase_in_different_batches_pair(spark, tmp_path, lake):
    tables = tmp_path / "tables"
    tables.mkdir()
    land(tables, "order_data", 1, [order_row(1, 7, 5, 1, t(0), 1, 10)])
    behavior = spark.createDataFrame(
        [("file", 7, "click", 5, t(0) - timedelta(minutes=3)), ("file", 7, "click", 5, t(0, 30))],
        "source string, user_author_id bigint, action string, button_product_id bigint, date timestamp",
    )
    behavior.write.parquet(str(tmp_path / "views"))
    tb = Tables(spark, str(tables))

    def writer():
        views = spark.readStream.schema(behavior.schema).parquet(str(tmp_path / "views"))
        return pairs.view_purchase_stream(views, tb.stream("order_data", 1), lake)

    run_available(writer())
    land(tables, "order_data", 2, [order_row(2, 7, 5, 1, t(2), 1, 10), order_row(3, 9, 5, 1, t(0) - timedelta(days=30), 1, 10)])
    run_available(writer())
    # A view that arrives a month behind the newest rows still pairs.
    late = t(0) - timedelta(days=30, minutes=5)
    spark.createDataFrame([("file", 9, "click", 5, late)], behavior.schema).write.mode("append").parquet(str(tmp_path / "views"))
    run_available(writer())
    run_available(writer())
    got = collect(spark.read.parquet(lake.processed("view_purchase_pairs")), "order_id", "view_date")
    assert got == [
        (1, t(0) - timedelta(minutes=3)),
        (2, t(0) - timedelta(minutes=3)),
        (2, t(0, 30)),
        (3, late),
    ]


@pytest.mark.parametrize("batches", [1, 3])
def test_coupon_stream_equals_backfill_in_event_order(spark, tmp_path, lake, batches):
    tables = tmp_path / "tables"
    tables.mkdir()
    base = datetime(2024, 3, 20)
    bodies = []
    for i in range(30):
        when = base + timedelta(seconds=120 * i)
        user = 1 + i % 2
        price = 9_000 + 500 * (i % 3)
        bodies.append((f"compras_loja{1}", when, user, price))
    per_file = -(-len(bodies) // batches)
    for part in range(batches):
        chunk = bodies[part * per_file : (part + 1) * per_file]
        land(
            tables,
            "purchase_messages",
            part,
            [
                (q, w, f'{{"user_id": {u}, "shop_id": 1, "price": {p}, "purchase_date": {(w - EPOCH).total_seconds()}}}')
                for q, w, u, p in chunk
            ],
        )
    tb = Tables(spark, str(tables))

    def writer():
        classified = purchase_queue.classify_purchase_messages(tb.stream("purchase_messages", 1))
        return coupon_streams.coupon_stream(purchase_queue.parsed_purchase_messages(classified), lake)

    run_available(writer())
    run_available(writer())
    got = collect(coupon_streams.read_coupons(spark, lake), "user_id", "coupon_time")
    purchases = purchase_queue.parsed_purchase_messages(
        purchase_queue.classify_purchase_messages(tb("purchase_messages"))
    ).withColumn("id", F.monotonically_increasing_id())
    want = collect(rewards.coupons(purchases), "user_id", "coupon_time")
    assert got == want
    assert len(got) >= 2


def test_views_mart_stream_reflects_late_and_changed_listings(spark, tmp_path, lake):
    tables = tmp_path / "tables"
    tables.mkdir()
    land(tables, "shop_data", 1, [(1, 1, "North"), (2, 2, "South")])
    land(tables, "product_data", 1, [(1, 5, "Lamp", None, 10, None, 1)])
    land(tables, "behavior_lines", 1, [("behavior/log_0.txt", 1, "7,click,5,P,form,T,2024-03-20 10:00:00")])
    land(tables, "behavior_messages", 1, [])
    tb = Tables(spark, str(tables))

    def behavior():
        files = log_lines.parsed_behavior_lines(log_lines.classify_behavior_lines(tb.stream("behavior_lines", 1)))
        hooks = webhook.parsed_behavior_messages(webhook.classify_behavior_messages(tb.stream("behavior_messages", 1)))
        return stage_behavior_log(files, hooks)

    def written():
        run_available(mart_streams.labelled_mart_stream(behavior(), mart_streams.VIEWS_MART, tb, lake))
        mart = mart_streams.read_labelled_mart(spark, mart_streams.VIEWS_MART, tb, lake)
        return collect(mart, "button_product_id", "name", "shop_name")

    assert written() == [(5, "Lamp", "North")]
    land(tables, "behavior_lines", 2, [("behavior/log_1.txt", 1, "8,click,6,P,form,T,2024-03-20 10:01:00")])
    assert written() == [(5, "Lamp", "North")]
    # Product 6 is listed only now, and product 5 moves to shop 2 under a new name.
    land(tables, "product_data", 2, [(2, 6, "Desk", None, 20, None, 1), (3, 5, "Lamp XL", None, 12, None, 2)])
    assert written() == [(5, "Lamp XL", "South"), (6, "Desk", "North")]  # no new event: readers see it
    land(tables, "behavior_lines", 3, [("behavior/log_2.txt", 1, "9,click,6,P,form,T,2024-03-20 10:02:00")])
    assert written() == [(5, "Lamp XL", "South"), (6, "Desk", "North"), (6, "Desk", "North")]
    stored = spark.read.parquet(lake.processed("views_mart")).where("batch = 2")
    assert stored.count() == 3  # the new event, and the earlier ones with their new labels


def test_coupon_service_reads_the_feed_folders_as_one_stream(spark, tmp_path, lake):
    feed_root = tmp_path / "feed"
    for shop, bodies in {1: ["a", "b"], 2: ["c"]}.items():
        folder = feed_root / f"queue=compras_loja{shop}"
        folder.mkdir(parents=True)
        lines = [
            f'{{"user_id": 9, "shop_id": {shop}, "price": 60000, "purchase_date": {1710000000 + i}}}'
            for i, _ in enumerate(bodies)
        ]
        (folder / "part-0.txt").write_text("\n".join(lines) + "\n")

    def writer():
        feed = purchase_queue.read_purchase_feed(spark, str(feed_root), stream=True)
        decoded = purchase_queue.parsed_purchase_messages(purchase_queue.classify_purchase_messages(feed))
        return coupon_streams.coupon_stream(decoded, lake)

    run_available(writer())
    run_available(writer())
    got = collect(coupon_streams.read_coupons(spark, lake), "shop_id", "price")
    assert got == [(1, 60000), (1, 60000), (2, 60000)]


def test_late_purchases_are_placed_in_event_order(spark, tmp_path, lake):
    tables = tmp_path / "tables"
    tables.mkdir()
    base = datetime(2024, 3, 20)

    def message(user, second, price):
        when = base + timedelta(seconds=second)
        body = f'{{"user_id": {user}, "shop_id": 1, "price": {price}, "purchase_date": {(when - EPOCH).total_seconds()}}}'
        return ("compras_loja1", when, body)

    # User 1: the coupon due at 600 s only appears once the purchase at 0 s arrives.
    # User 2: the late purchase at 300 s moves the coupon from 600 s to 300 s.
    land(tables, "purchase_messages", 1, [message(1, 600, 20_000), message(2, 0, 30_000), message(2, 600, 20_000)])
    land(tables, "purchase_messages", 2, [message(1, 0, 30_000), message(2, 300, 25_000)])
    tb = Tables(spark, str(tables))

    def writer():
        classified = purchase_queue.classify_purchase_messages(tb.stream("purchase_messages", 1))
        return coupon_streams.coupon_stream(purchase_queue.parsed_purchase_messages(classified), lake)

    run_available(writer())
    run_available(writer())
    got = collect(coupon_streams.read_coupons(spark, lake), "user_id", "coupon_time")
    assert got == [(1, base + timedelta(seconds=600)), (2, base + timedelta(seconds=300))]
    changes = collect(spark.read.parquet(lake.processed("coupon_changes")), "user_id", "change")
    assert (2, -1) in changes


def test_a_purchase_a_month_late_changes_only_its_own_coupons(spark, tmp_path, lake):
    schema = "shop_id bigint, user_id bigint, price bigint, purchase_date timestamp"
    source = str(tmp_path / "purchases")
    batches = [
        [(1, 1, 30_000, t(0)), (1, 1, 20_000, t(5)), (1, 1, 25_000, t(6)), (1, 1, 25_000, t(6))],
        [(1, 1, 40_000, t(0) - timedelta(days=30))],
        [(1, 1, 1, t(6, 30)), (1, 1, 25_000, t(7)), (1, 1, 10_000, t(1) - timedelta(days=30))],
    ]

    def writer():
        return coupon_streams.coupon_stream(spark.readStream.schema(schema).parquet(source), lake)

    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        run_available(writer())
    run_available(writer())
    got = collect(coupon_streams.read_coupons(spark, lake), "coupon_time")
    assert got == [(t(1) - timedelta(days=30),), (t(5),), (t(6),)]
    changes = spark.read.parquet(lake.processed("coupon_changes"))
    assert changes.where("change < 0").count() == 0


def test_viewer_stream_counts_products_listed_later(spark, tmp_path):
    land(tmp_path, "shop_data", 1, [(1, 1, "North")])
    land(tmp_path, "product_data", 1, [(1, 5, "Lamp", None, 10, None, 1)])
    lines = ["7,click,5,P,f,T,2024-03-20 10:00:00", "7,click,5,P,f,T,2024-03-20 10:00:09", "8,click,5,P,f,T,2024-03-20 10:00:10", "8,click,6,P,f,T,2024-03-20 10:00:11"]
    land(tmp_path, "behavior_lines", 1, [("behavior/log_0.txt", i + 1, line) for i, line in enumerate(lines)])
    land(tmp_path, "behavior_messages", 1, [])
    viewers = jobs.unique_viewers_stream(spark, str(tmp_path))
    assert collect(viewers, "button_product_id", "window_start", "unique_users") == [(5, t(0), 2)]
    trending = jobs.trending_products_stream(spark, str(tmp_path), slide="1 hour")
    assert collect(trending, "button_product_id", "window_start", "view_count") == [(5, t(0), 3)]


def test_unchanged_labels_leave_the_mart_as_stored(spark, tmp_path, lake, capsys):
    land(tmp_path, "shop_data", 1, [(1, 1, "North")])
    land(tmp_path, "product_data", 1, [(1, 5, "Lamp", None, 10, None, 1)])
    land(tmp_path, "behavior_lines", 1, [("behavior/log_0.txt", 1, "7,click,5,P,f,T,2024-03-20 10:00:00")])
    land(tmp_path, "behavior_messages", 1, [])
    mart = jobs.views_mart_stream(spark, str(tmp_path), lake=lake)
    assert collect(mart, "button_product_id", "name") == [(5, "Lamp")]
    capsys.readouterr()
    mart.explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Join" not in plan and "Exchange" not in plan
    land(tmp_path, "product_data", 2, [(2, 5, "Lantern", None, 10, None, 1)])
    again = mart_streams.read_labelled_mart(spark, mart_streams.VIEWS_MART, Tables(spark, str(tmp_path)), lake)
    assert collect(again, "button_product_id", "name") == [(5, "Lantern")]


def test_the_lines_of_one_file_are_parsed_by_all_cores(spark, tmp_path):
    lines = spark.range(400).selectExpr("'a.log' AS file_name", "id AS line_no", "'a line' AS line")
    lines.coalesce(1).write.parquet(str(tmp_path / "behavior_lines.parquet"))
    tasks = []
    writer = Tables(spark, str(tmp_path)).stream("behavior_lines", 1).writeStream.foreachBatch(
        lambda batch, _: tasks.append(batch.select(F.spark_partition_id()).distinct().count())
    )
    run_available(writer.option("checkpointLocation", str(tmp_path / "checkpoint")))
    assert tasks == [spark.sparkContext.defaultParallelism]
