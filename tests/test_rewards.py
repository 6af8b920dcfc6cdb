"""The coupon rule: worked cases, and agreement with a plain sequential loop.

All purchases are made up for the tests (fixed cases and seeded random ones).
"""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shoplens.operators import feeds, rewards
from tests.builders import order, orders

T0 = datetime(2024, 3, 10, 0, 0, 0)


def sec(s):
    return T0 + timedelta(seconds=s)


def coupon_ids(df):
    return sorted(r.order_id for r in df.collect())


def test_worked_cases_default_rules(spark):
    rows = [
        order(1, 1, 5, 1, sec(0), 1, 30_000),
        order(2, 1, 5, 1, sec(600), 1, 20_000),  # both edges count: coupon
        order(3, 1, 5, 1, sec(601), 1, 30_000),  # history was cleared
        order(4, 2, 5, 1, sec(0), 1, 30_000),
        order(5, 2, 5, 1, sec(601), 1, 20_000),  # one second too late
        order(6, 3, 5, 1, sec(0), 1, 40_000),
        order(7, 3, 5, 1, sec(10_000), 1, 40_000),
        order(8, 3, 5, 1, sec(21_600), 1, 20_000),  # the six-hour rule
        order(9, 4, 5, 1, sec(0), 1, 30_000),
        order(10, 4, 5, 1, sec(1), 2, 30_000),  # another shop
    ]
    found = rewards.coupons(orders(spark, rows))
    assert coupon_ids(found) == [2, 8]
    spend = {r.id: r for r in rewards.trailing_spend_report(orders(spark, rows)).collect()}
    assert spend[3].spend_short == 50_000 and spend[3].meets_rule
    assert spend[5].spend_short == 20_000 and not spend[5].meets_rule


def test_same_instant_orders_walk_by_id(spark):
    rows = [
        order(1, 1, 5, 1, sec(0), 1, 50_000),  # fires alone
        order(2, 1, 5, 1, sec(0), 1, 50_000),  # fires again after the reset
        order(3, 1, 5, 1, sec(0), 1, 10_000),
    ]
    assert coupon_ids(rewards.coupons(orders(spark, rows))) == [1, 2]
    spend = {r.id: r.spend_short for r in rewards.trailing_spend_report(orders(spark, rows)).collect()}
    assert spend == {1: 110_000, 2: 110_000, 3: 110_000}


def brute_force(rows, rules):
    """The rule exactly as stated, one key and one purchase at a time."""
    keys = {}
    for r in rows:
        if None in (r[8], r[1], r[4], r[9]):
            continue
        keys.setdefault((r[8], r[1]), []).append(r)
    fired = []
    for key_rows in keys.values():
        history = []
        for r in sorted(key_rows, key=lambda x: (x[4], x[0])):
            history.append(r)
            hit = False
            for threshold, seconds in rules.values():
                total = sum(h[9] for h in history if h[4] >= r[4] - timedelta(seconds=seconds))
                if total >= threshold:
                    hit = True
            if hit:
                fired.append(r[0])
                history = []
    return sorted(fired)


def random_orders(seed, n=400):
    rng = random.Random(seed)
    rows = []
    t = 0
    for i in range(1, n + 1):
        t += rng.choice([0, 0, 1, 30, 200, 900, 4000, 30_000])
        user = rng.choice([1, 1, 1, 2, 3, None])  # user 1 is a hot key
        shop = rng.choice([0, 1, 1, 2])
        price = rng.choice([None, 10, 40, 70, 150])
        when = None if rng.random() < 0.02 else sec(t + rng.choice([0, 0, -5, 3]))
        rows.append(order(i, user, 5, 1, when, shop, price))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_walk_matches_sequential_loop(spark, seed):
    rules = {"short": (200, 600), "long": (400, 7_200)}
    rows = random_orders(seed)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # keys span many batches
    try:
        for bucket in (None, 7_200, 20_000):
            got = coupon_ids(rewards.coupons(orders(spark, rows), rules, bucket_seconds=bucket))
            assert got == brute_force(rows, rules), bucket
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_a_key_without_pauses_is_walked_by_many_tasks(spark):
    rules = {"short": (200, 600), "long": (400, 7_200)}
    draw, when, rows = random.Random(9), 0, []
    for i in range(1500):
        when += draw.choice([0, 1, 60, 300, 1500])  # never as long as a rule's interval
        rows.append(order(i, 1, 5, 1, sec(when), 1, draw.choice([0, 10, 30, 90, 250])))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rewards.coupons(orders(spark, rows), rules).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.order_id for r in found) == brute_force(rows, rules)
    assert len({r.task for r in found}) == 4  # all tasks of the test session


@pytest.mark.parametrize("seed", [4, 5])
def test_trailing_spend_matches_direct_sums(spark, seed):
    rules = {"short": (200, 600), "long": (400, 7_200)}
    rows = random_orders(seed)
    got = {r.id: (r.spend_short, r.spend_long) for r in rewards.trailing_spend_report(orders(spark, rows), rules).collect()}
    valid = [r for r in rows if None not in (r[8], r[1], r[4], r[9])]
    want = {}
    for r in valid:
        peers = [q for q in valid if (q[8], q[1]) == (r[8], r[1]) and q[4] <= r[4]]
        want[r[0]] = tuple(
            sum(q[9] for q in peers if q[4] >= r[4] - timedelta(seconds=s)) for _, s in rules.values()
        )
    assert got == want


def test_coupon_messages_round_down_to_whole_seconds(spark):
    coupons = spark.createDataFrame(
        [(3, 7, 11, datetime(2024, 3, 10, 0, 0, 5, 999_999))],
        "shop_id bigint, user_id bigint, order_id bigint, coupon_time timestamp",
    )
    (row,) = feeds.coupon_messages(coupons).collect()
    assert (row.user_id, row.store_id, row.timestamp) == (7, 3, 1710028805)
    assert row.message == '{"user_id":7,"store_id":3,"timestamp":1710028805}'


def test_feed_round_trip_drives_the_same_coupons(spark, tmp_path):
    from shoplens.lake import Lake
    from shoplens.plans import jobs
    from shoplens.sources import purchase_queue

    rows = [order(i, 1 + i % 2, 5, 1, sec(100 * i), 1 + i % 3, 25_000) for i in range(1, 40)]
    tables = tmp_path / "tables"
    orders(spark, rows).write.parquet(str(tables / "order_data.parquet"))
    lake = Lake(str(tmp_path / "lake"))
    jobs.order_feed_export(spark, str(tables), lake)
    feed = purchase_queue.read_purchase_feed(spark, lake.outbox("purchase_feed"))
    assert sorted(r.queue for r in feed.select("queue").distinct().collect()) == [
        "compras_loja1", "compras_loja2", "compras_loja3",
    ]
    decoded = purchase_queue.parsed_purchase_messages(purchase_queue.classify_purchase_messages(feed))
    assert decoded.count() == len(rows)
    from_feed = sorted(
        (r.shop_id, r.user_id, r.coupon_time)
        for r in rewards.coupons(decoded.withColumn("id", F.unix_micros("purchase_date"))).collect()
    )
    direct = sorted((r.shop_id, r.user_id, r.coupon_time) for r in rewards.coupons(orders(spark, rows)).collect())
    assert from_feed == direct and direct
