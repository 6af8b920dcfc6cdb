"""JDBC reads against an embedded Derby database (no server; made-up rows)."""

from datetime import datetime

from shoplens.plans import replication
from shoplens.sources import jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_and_incremental_reads(spark, tmp_path, lake):
    url = f"jdbc:derby:{tmp_path / 'source_db'};create=true"
    rows = [(i, 100 + i, f"shop {i % 3}", datetime(2024, 3, 1, 0, i)) for i in range(1, 41)]
    source = spark.createDataFrame(rows, "id bigint, shop_id bigint, shop_name string, created timestamp")
    jdbc.append_jdbc(source.drop("created"), url, "shop_data", DRIVER, "shop_name VARCHAR(64)")
    whole = jdbc.read_jdbc_table(spark, url, "shop_data", DRIVER, num_partitions=4)
    assert whole.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in whole.collect()) == list(range(1, 41))
    tail = jdbc.read_jdbc_table(spark, url, "shop_data", DRIVER, after=30, upto=35)
    assert sorted(r.id for r in tail.collect()) == [31, 32, 33, 34, 35]
    assert jdbc.read_jdbc_table(spark, url, "shop_data", DRIVER, after=40).count() == 0
    staged_source = whole.toDF("id", "shop_id", "shop_name")
    appended, cursor = replication.replicate(spark, staged_source, "shop_data", lake)
    assert appended.count() == 40 and cursor == 40
