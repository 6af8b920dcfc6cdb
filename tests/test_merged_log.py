"""Logs of micro-batches: the latest updates stand, and readers open few folders."""

from pyspark.sql import functions as F

from shoplens.streaming.merged_log import RUNS, MergedLog, added, distinct, newest


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "key bigint, value bigint").coalesce(1)


def test_updates_stand_whatever_was_merged(spark, tmp_path):
    log = MergedLog(str(tmp_path / "log"), "key bigint, value bigint", newest(["key"]))
    assert log.read(spark).count() == 0
    want = {}
    for batch in range(2 * RUNS + 3):
        log.write(rows(spark, (batch % 5, batch), (100 + batch, 1)), batch)
        want |= {batch % 5: batch, 100 + batch: 1}
        if batch in (RUNS, RUNS + 1):  # replayed after a crash, with a merge before it
            log.write(rows(spark, (batch % 5, batch), (100 + batch, 1)), batch)
    got = log.read(spark)
    assert {r.key: r.value for r in got.collect()} == want
    assert len(got.inputFiles()) <= 2 * 4 + 3


def test_many_batches_leave_few_folders_to_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shoplens.streaming.merged_log.RUNS", 3)
    log = MergedLog(str(tmp_path / "log"), "key bigint", distinct)
    for batch in range(29):
        log.write(spark.range(batch, batch + 2).select(F.col("id").alias("key")).coalesce(1), batch)
    got = log.read(spark)
    assert sorted(r.key for r in got.collect()) == list(range(30))
    folders = {f.rpartition("/")[0] for f in got.inputFiles()}
    assert len(folders) == 3  # batches 0 to 26, 27 and 28


def test_counts_add_up_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shoplens.streaming.merged_log.TASK_ROWS", 10)
    log = MergedLog(str(tmp_path / "log"), "key bigint, value bigint", added(["key"]))
    for batch in (0, 1, 1):  # the last is replayed
        log.write(spark.range(40).select(F.col("id").alias("key"), F.lit(batch + 1).cast("long").alias("value")), batch)
    got = log.read(spark, by="key")
    assert got.rdd.getNumPartitions() == 8
    assert {r.key: r.value for r in got.collect()} == dict.fromkeys(range(40), 3)
