"""Extractor laws: reruns add nothing, split runs equal one run."""

from shoplens.plans import replication
from shoplens.sources.tables import Tables


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_rerun_appends_nothing(spark, data_root, lake):
    source = Tables(spark, f"{data_root}/sf0.001")("order_data")
    first, cursor = replication.replicate(spark, source, "order_data", lake)
    again, cursor_again = replication.replicate(spark, source, "order_data", lake)
    assert ids(first) == ids(source)
    assert again.count() == 0 and cursor_again == cursor
    assert "payment_date" not in first.columns


def test_split_runs_equal_one_run(spark, data_root, lake, tmp_path):
    from shoplens.lake import Lake

    source = Tables(spark, f"{data_root}/sf0.001")("product_data")
    whole, _ = replication.replicate(spark, source, "product_data", Lake(str(tmp_path / "whole")))
    split_at = 20
    part_one, cursor = replication.replicate(spark, source.where(f"id <= {split_at}"), "product_data", lake)
    part_two, _ = replication.replicate(spark, source, "product_data", lake)
    assert cursor == max(i for i in ids(whole) if i <= split_at)
    assert ids(part_one) + ids(part_two) == ids(whole)
    staged = replication.read_staged(spark, lake, "product_data")
    assert ids(staged) == ids(whole)
    assert set(staged.columns) == {"id", "product_id", "name", "price", "shop_id"}


def test_cursor_parameter_and_high_water_marks(spark, data_root, lake):
    tables = f"{data_root}/sf0.001"
    marks = {r.table_name: r.max_id for r in replication.staging_high_water_marks(spark, tables).collect()}
    appended, cursor = replication.replicate(
        spark, Tables(spark, tables)("stock_data"), "stock_data", lake, cursor=marks["stock_data"]
    )
    assert appended.count() == 0 and cursor == marks["stock_data"]
    previous = {"shop_data": 10**9}
    raised = replication.staging_high_water_marks(spark, tables, previous).collect()
    assert {r.table_name: r.max_id for r in raised}["shop_data"] == 10**9


def test_row_counts_cover_every_table(spark, data_root):
    counts = {r.table_name: r.row_count for r in replication.table_row_counts(spark, f"{data_root}/sf0.001").collect()}
    assert set(counts) == set(replication.COUNTED_TABLES)
    assert all(v >= 0 for v in counts.values())
