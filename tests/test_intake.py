"""Strict parsing of log lines, webhook posts and purchase messages.

Every line and body below is made up for the tests, including the malformed ones.
"""

import json
from datetime import datetime

from shoplens.operators import feeds
from shoplens.sources import log_lines, purchase_queue, webhook

LINES = [
    ("b/log_1.txt", 1, "7,click,1001,Pointer pressed,table,Some text,2024-03-20 10:11:12", True),
    ("b/log_1.txt", 2, "7,click,1001,2024-03-20 10:11:12.5", True),  # legacy 4-field layout
    ("b/log_1.txt", 3, "7,drag,0,Pointer moved,table,Text, with a comma,2024-03-20 10:11:12", False),
    ("b/log_1.txt", 4, "anonymous,hover,0,P,form,T,2024-03-20 10:11:12", False),
    ("b/log_1.txt", 5, "7,click,1001,P,form,T,20-03-2024 10:11:12", False),  # day first
    ("b/log_1.txt", 6, "", False),
    ("b/log_1.txt", 7, "7,click,1001,P,form,T,2024-03-20T10:11:12", False),
    ("b/log_1.txt", 8, "7,click,1001,P,form,T,2024-03-20 10:11:12.1234567", False),
    ("b/log_1.txt", 9, "-7,click,1001,P,form,T,2024-03-20 10:11:12", False),
    ("b/log_1.txt", 10, " 7,click,1001,P,form,T,2024-03-20 10:11:12", False),
    ("b/log_1.txt", 11, "7,click,1001,P,form,T,2024-02-30 10:11:12", False),
    ("b/log_1.txt", 12, "7, Click ,1001,P,form,T,2024-03-20 23:59:59.999999", True),
    ("b/log_1.txt", 13, "7,click,1001,P,form", False),  # cut short
]


def test_behavior_lines_parse_or_reject_each_line_once(spark):
    df = spark.createDataFrame([r[:3] for r in LINES], "file_name string, line_no bigint, line string")
    classified = log_lines.classify_behavior_lines(df)
    parsed = {r.line_no: r for r in log_lines.parsed_behavior_lines(classified).collect()}
    rejected = {r.line_no: r for r in log_lines.rejected_lines(classified).collect()}
    assert set(parsed) == {r[1] for r in LINES if r[3]}
    assert set(rejected) == {r[1] for r in LINES if not r[3]}
    assert all(r.reason for r in rejected.values())
    assert rejected[6].line == ""
    assert parsed[2].date == datetime(2024, 3, 20, 10, 11, 12, 500000)
    assert parsed[12].action == " Click "
    assert parsed[12].date == datetime(2024, 3, 20, 23, 59, 59, 999999)


def test_app_log_kinds_have_their_own_layouts(spark):
    rows = [
        ("audit/log_0.txt", 1, "5,update,Record was edited,Text,2024-01-01 00:00:00"),
        ("audit/log_0.txt", 2, "x,update,Record was edited,Text,2024-01-01 00:00:00"),
        ("failure/log_0.txt", 1, "db,high,Timeout,Text,2024-01-01 00:00:00.25"),
        ("failure/log_0.txt", 2, "db,high,Timeout,Text, more,2024-01-01 00:00:00"),
        ("debug/log_0.txt", 1, "Cache warm,Text,2024-01-01 00:00:00"),
        ("debug/log_0.txt", 2, "Cache warm,Text,2024-01-01T00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    for kind in log_lines.APP_LOG_KINDS:
        parsed = log_lines.parsed_app_log_lines(log_lines.classify_app_log_lines(df, kind), kind).collect()
        assert [(r.file_name, r.line_no) for r in parsed] == [(f"{kind}/log_0.txt", 1)]
        assert list(parsed[0].asDict()) == log_lines.APP_LOG_COLUMNS[kind]


BODIES = [
    ('{"user_author_id": 5, "action": "click", "button_product_id": 9, "date": 1710720814.484711}', True),
    ('{"user_author_id": "5", "action": "click", "button_product_id": 9, "date": 1710720814}', True),
    ('{"user_author_id": null, "action": null, "button_product_id": null, "date": 1.5e9, "x": 1}', True),
    ('{"user_author_id": 5, "action": "click", "button_product_id": 9}', False),
    ('{"user_author_id": 5, "action": "click", "button_product_id": 9, "date": "2024-03-22 07:54:18"}', False),
    ('{"user_author_id": 5, "action": "click", "button_product_id": 9, "date": 171072', False),
    ('{"user_author_id": 5.0, "action": "click", "button_product_id": 9, "date": 1710720814}', False),
    ('{"user_author_id": "5a", "action": "click", "button_product_id": 9, "date": 1710720814}', False),
    ('{"user_author_id": 5, "action": 3, "button_product_id": 9, "date": 1710720814}', False),
    ("[1, 2]", False),
]


def test_webhook_bodies(spark):
    received = datetime(2024, 3, 22, 8, 0, 0)
    df = spark.createDataFrame([(received, b) for b, _ in BODIES], "received_at timestamp, body string")
    classified = webhook.classify_behavior_messages(df)
    parsed = webhook.parsed_behavior_messages(classified).collect()
    rejected = webhook.rejected_behavior_messages(classified).collect()
    assert len(parsed) + len(rejected) == len(BODIES)
    assert sorted(r.body for r in rejected) == sorted(b for b, ok in BODIES if not ok)
    first = parsed[0]
    assert (first.user_author_id, first.action, first.button_product_id) == (5, "click", 9)
    assert first.date == datetime(2024, 3, 18, 0, 13, 34, 484711)
    assert parsed[1].user_author_id == 5
    assert parsed[2].user_author_id is None and parsed[2].action is None


def test_purchase_messages_and_round_trip(spark):
    orders = spark.createDataFrame(
        [
            (1, 4, 7, 2, datetime(2024, 3, 18, 0, 13, 34, 484711), None, None, None, 3, 1280),
            (2, 5, None, None, datetime(2024, 3, 18, 1, 0, 0), datetime(2024, 3, 19), None, None, 0, 10),
            (3, 5, 7, 1, datetime(2024, 3, 18, 1, 0, 0), None, None, None, None, 10),
        ],
        "id bigint, user_id bigint, product_id bigint, quantity bigint, purchase_date timestamp, "
        "payment_date timestamp, shipping_date timestamp, delivery_date timestamp, shop_id bigint, price bigint",
    )
    feed = feeds.order_feed(orders)
    encoded = feed.collect()
    assert [r.queue for r in encoded] == ["compras_loja3", "compras_loja0"]
    body = json.loads(encoded[1].body)
    assert set(body) == {
        "user_id", "product_id", "quantity", "purchase_date", "payment_date",
        "shipping_date", "delivery_date", "shop_id", "price",
    }
    assert body["product_id"] is None and body["delivery_date"] is None
    extra = [
        ("compras_loja8", '{"user_id": 6, "value": 1440, "timestamp": 1710722345.7, "product_id": 1, "store_id": 8}'),
        ("compras_loja1", '{"user_id": 6, "shop_id": 1, "price": "12", "purchase_date": 1710722345.7}'),
        ("compras_loja1", '{"user_id": null, "shop_id": 1, "price": 12, "purchase_date": 1710722345.7}'),
        ("compras_loja1", '{"user_id": 6, "shop_id": 1, "price": 12, "purchase_date": 17107'),
    ]
    messages = feed.select("queue", published_column(), "body").unionByName(
        spark.createDataFrame(
            [(q, datetime(2024, 3, 18), b) for q, b in extra], "queue string, published_at timestamp, body string"
        )
    )
    classified = purchase_queue.classify_purchase_messages(messages)
    decoded = sorted(purchase_queue.parsed_purchase_messages(classified).collect(), key=lambda r: r.user_id)
    assert len(purchase_queue.rejected_purchase_messages(classified).collect()) == len(extra)
    want = sorted(orders.where("shop_id IS NOT NULL").collect(), key=lambda r: r.user_id)
    for got, source in zip(decoded, want):
        for col in ("user_id", "product_id", "quantity", "shop_id", "price", "purchase_date"):
            assert getattr(got, col) == getattr(source, col)


def published_column():
    from pyspark.sql import functions as F

    return F.lit(datetime(2024, 3, 18)).cast("timestamp").alias("published_at")


def test_log_files_keep_exact_line_numbers(spark, tmp_path):
    folder = tmp_path / "audit"
    folder.mkdir()
    # Made-up log files: Windows line ends, an empty line, no final newline.
    (folder / "log_3.txt").write_bytes(b"5,read,Viewed,Text,2024-01-01 00:00:00\r\n\r\n6,read,Viewed,Text,2024-01-01 00:00:01")
    (folder / "log_7.txt").write_text("7,update,Edited,Text,2024-01-01 00:00:02\n")
    lines = sorted(tuple(r) for r in log_lines.read_log_files(spark, str(folder)).collect())
    assert lines == [
        ("audit/log_3.txt", 1, "5,read,Viewed,Text,2024-01-01 00:00:00"),
        ("audit/log_3.txt", 2, ""),
        ("audit/log_3.txt", 3, "6,read,Viewed,Text,2024-01-01 00:00:01"),
        ("audit/log_7.txt", 1, "7,update,Edited,Text,2024-01-01 00:00:02"),
    ]
