"""Click counts kept beside the staged events of a lake.

Counts per product and UTC hour add up, so a refresh counts only the events that
arrived since the last one.  Readers add what has arrived since then, so a report is
exact whenever it runs, and reads the counts and the newest events instead of all.

A refresh writes its counts first and how far it read last; one that dies in between
stays unseen, and the next one replaces it.  Counted events must stay as they are: use
this on lakes that streams or cycles fill, not on one whose events are staged anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import Lake, overwrite_batch, read_or_none
from shoplens.operators import viewing
from shoplens.plans import intake
from shoplens.streaming.merged_log import MergedLog

COUNTS_SCHEMA = "button_product_id bigint, date timestamp, view_count bigint"


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("button_product_id", "date").agg(F.sum("view_count").alias("view_count"))


def _counts(lake: Lake) -> MergedLog:
    return MergedLog(lake.processed("hourly_views"), COUNTS_SCHEMA, _add_up)


def _marks_path(lake: Lake) -> str:
    return lake.processed("hourly_views_read")


def _counted(spark: SparkSession, lake: Lake) -> tuple[int, dict[str, int]]:
    """Number of the last refresh (-1 before the first), and the last batch of each
    event source that it counted."""
    stored = read_or_none(spark, _marks_path(lake))
    if stored is None:
        return -1, {}
    marks = stored.groupBy("source").agg(F.max("upto").alias("upto"), F.max("batch").alias("refresh")).collect()
    return max(m.refresh for m in marks), {m.source: m.upto for m in marks}


def count_new_views(spark: SparkSession, lake: Lake) -> None:
    """Count the clicks that were staged since the last refresh."""
    last, seen = _counted(spark, lake)
    events = intake.read_behavior_log(spark, lake).where(intake.arrived_after(seen))
    reached = {r.source: r.upto for r in events.groupBy("source").agg(F.max("batch").alias("upto")).collect()}
    if not reached:
        return
    # Batches that arrive from here on are left to the next refresh.
    known = events.where(~intake.arrived_after(seen | reached))
    _counts(lake).write(viewing.hourly_views(known), last + 1)
    marks = spark.createDataFrame(list((seen | reached).items()), "source string, upto bigint")
    overwrite_batch(marks.coalesce(1), _marks_path(lake), last + 1)


def hourly_views(spark: SparkSession, lake: Lake) -> DataFrame:
    """button_product_id, date (the start of a UTC hour) and view_count of all staged clicks."""
    last, seen = _counted(spark, lake)
    newest = viewing.hourly_views(intake.read_behavior_log(spark, lake).where(intake.arrived_after(seen)))
    if last < 0:
        return newest
    return _add_up(_counts(lake).read(spark, last).unionByName(newest))
