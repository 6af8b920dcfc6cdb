"""Ranks within groups when one group dominates (made-up rows)."""

import random

from pyspark.sql import functions as F

from shoplens.operators.ranking import rank_within


def test_hot_group_is_ranked_across_partitions(spark):
    rng = random.Random(7)
    rows = [(0 if i % 10 else 1 + i % 3, i, rng.randint(0, 20)) for i in range(3000)]  # group 0 is hot
    df = spark.createDataFrame(rows, "shop_id bigint, product_id bigint, view_count bigint").repartition(6)
    # Keep the range partitions apart so the hot group really spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_within(df, "shop_id", [F.desc("view_count"), F.col("product_id")])
        spread = ranked.where("shop_id = 0").select(F.spark_partition_id().alias("p")).distinct().count()
        got = {(r.shop_id, r.product_id): r.rank for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spread > 1
    want = {}
    for shop in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == shop), key=lambda r: (-r[2], r[1]))
        want.update({(shop, r[1]): i + 1 for i, r in enumerate(mine)})
    assert got == want
