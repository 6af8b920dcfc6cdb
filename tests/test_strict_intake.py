"""Values at the edges of what the intake accepts, and empty tables."""

from pyspark.sql import functions as F

from shoplens.functions.parsing import strict_bigint
from shoplens.functions.timecols import epoch_decimal_to_timestamp
from shoplens.plans import intake
from shoplens.sources.tables import conform, read_table_stream, table_schema


def test_ids_with_a_line_end_and_dates_out_of_range_are_null(spark):
    row = spark.range(1).select(
        strict_bigint(F.lit("5\n")), strict_bigint(F.lit("-5"), signed=True),
        epoch_decimal_to_timestamp(F.lit(1710720814484711)), epoch_decimal_to_timestamp(F.lit(0)),
    ).first()
    assert row[0] is None and row[1] == -5 and row[2] is None and row[3] is not None


def test_an_empty_intake_reads_as_an_empty_table(spark, tmp_path):
    lines = spark.createDataFrame([], table_schema("app_log_lines"))
    path = str(tmp_path / "intake")
    rows = intake.app_log_intake(lines)
    intake.write_intake(rows, path)
    assert intake.read_partition(path, rows, outcome=intake.PARSED).count() == 0


def test_streams_read_single_files_and_folders(spark, tmp_path):
    rows = conform(spark.createDataFrame([(1, 7, "a"), (2, 8, "b")], table_schema("shop_data")), "shop_data")
    rows.repartition(2).write.parquet(str(tmp_path / "shop_data.parquet"))
    rows.toPandas().to_parquet(tmp_path / "shop_data_2.parquet")
    stream = read_table_stream(spark, str(tmp_path), "shop_data")
    query = stream.writeStream.format("memory").queryName("shops_seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("shops_seen").count() == 4
