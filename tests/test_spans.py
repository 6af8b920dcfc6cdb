"""Tables stored by time: files follow the volume, and readers open few of them."""

from pyspark.sql import functions as F

from shoplens.spans import busy_ranges, in_ranges, write_in_spans


def at():
    return F.col("at")


def test_a_late_row_opens_only_the_files_around_it(spark, tmp_path):
    root = str(tmp_path / "rows")
    # A year of one row a day, then a batch of recent rows with one that is late.
    write_in_spans(spark.range(365).toDF("at"), at(), root, 0, file_rows=10)
    write_in_spans(spark.createDataFrame([(363,), (364,), (40,)], "at long"), at(), root, 1)
    rows = spark.read.parquet(root)
    ranges = busy_ranges(rows.where("batch = 1"), at())
    assert ranges == [(40, 40), (363, 364)]
    near = rows.where(in_ranges(at(), [(low - 1, high + 1) for low, high in ranges]) & (F.col("batch") == 0))
    assert sorted(r["at"] for r in near.collect()) == [39, 40, 41, 362, 363, 364]
    opened = rows.where(in_ranges(F.col("first_slot"), [(0, 999)])).select(F.input_file_name()).distinct().count()
    assert near.select(F.input_file_name()).distinct().count() <= 4 < 30 < opened


def test_ranges_are_few_and_hold_every_slot(spark):
    rows = spark.createDataFrame([(n * n,) for n in range(50)] + [(None,)], "at long")
    ranges = busy_ranges(rows, at(), most=5)
    assert len(ranges) == 5 and ranges[-1] == (49 * 49, 49 * 49)
    assert all(any(low <= n * n <= high for low, high in ranges) for n in range(50))
    assert busy_ranges(rows.limit(0), at()) == []
