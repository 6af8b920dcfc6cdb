"""Intake of raw inputs: log lines, webhook posts and purchase messages.

Each intake writes one dataset partitioned by ``outcome`` (``parsed`` or
``rejected``): one scan of the raw input yields both the staged rows and the
quarantine, and readers prune to the partition they need.  Parsed rows drop
the raw text; rejected rows keep it with their ``reason``.

The staged behaviour table takes the events of both sources.  It is stored by UTC day
(see :mod:`shoplens.spans`), so reports open only the files with the days they need.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import as_utc, utc_date
from shoplens.lake import Lake, read_or_none
from shoplens.operators.staging import STAGED_BEHAVIOR_COLUMNS
from shoplens.sources import log_lines, purchase_queue, webhook
from shoplens.spans import FILE_ROWS, write_in_spans

PARSED = "parsed"
REJECTED = "rejected"


def _outcome() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit(PARSED)).otherwise(F.lit(REJECTED))


def behavior_file_intake(lines: DataFrame) -> DataFrame:
    classified = log_lines.classify_behavior_lines(lines)
    keep_raw = F.when(F.col("reason").isNotNull(), F.col("line"))
    return classified.withColumn("line", keep_raw).withColumn("outcome", _outcome())


def behavior_webhook_intake(messages: DataFrame) -> DataFrame:
    classified = webhook.classify_behavior_messages(messages)
    keep_raw = F.when(F.col("reason").isNotNull(), F.col("body"))
    return classified.withColumn("body", keep_raw).withColumn("outcome", _outcome())


def purchase_intake(messages: DataFrame) -> DataFrame:
    classified = purchase_queue.classify_purchase_messages(messages)
    keep_raw = F.when(F.col("reason").isNotNull(), F.col("body"))
    return classified.withColumn("body", keep_raw).withColumn("outcome", _outcome())


def app_log_intake(lines: DataFrame, kinds: tuple[str, ...] = log_lines.APP_LOG_KINDS) -> DataFrame:
    """The application logs of these kinds in one dataset with a ``kind`` column."""
    parts = []
    for kind in kinds:
        classified = log_lines.classify_app_log_lines(lines, kind)
        parts.append(classified.withColumn("kind", F.lit(kind)))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    keep_raw = F.when(F.col("reason").isNotNull(), F.col("line"))
    return merged.withColumn("line", keep_raw).withColumn("outcome", _outcome())


def write_intake(df: DataFrame, path: str, partitions: tuple[str, ...] = ("outcome",)) -> None:
    df.write.mode("append").partitionBy(*partitions).parquet(path)


def read_partition(path: str, written: DataFrame, **partition: str) -> DataFrame:
    """The stored rows of an intake.  ``written`` is what was stored there, for its
    columns, as a folder without rows tells none."""
    df = written.sparkSession.read.schema(written.schema).parquet(path)
    for key, value in partition.items():
        df = df.where(F.col(key) == F.lit(value))
    return df


# Paths of the intake datasets inside a lake.
def purchase_path(lake: Lake) -> str:
    return lake.staging("purchase_intake")


def app_log_path(lake: Lake) -> str:
    return lake.staging("app_log_intake")


#: Where behaviour events come from.
EVENT_SOURCES = ("file", "webhook")
#: Below every batch number.
BEFORE_ALL = -1

BEHAVIOR_LOG_SCHEMA = (
    "user_author_id bigint, action string, button_product_id bigint, date timestamp, "
    "source string, batch bigint, outcome string, first_slot date, last_slot date"
)


def behavior_log_path(lake: Lake) -> str:
    return lake.staging("behavior_log")


def _behavior_source_path(lake: Lake, source: str) -> str:
    return f"{behavior_log_path(lake)}/source={source}"


def arrived_after(seen: dict[str, int]) -> Column:
    """Whether a staged event came in a later batch than the last one ``seen`` of its source."""
    later = [(F.col("source") == s) & (F.col("batch") > F.lit(seen.get(s, BEFORE_ALL))) for s in EVENT_SOURCES]
    return reduce(Column.__or__, later)


def write_behavior_log(rows: DataFrame, source: str, lake: Lake, batch_id: int, file_rows: int = FILE_ROWS) -> None:
    """Add one batch of an intake to the staged behaviour table; the same
    ``batch_id`` again replaces the batch."""
    day = F.when(F.col("outcome") == PARSED, utc_date("date"))
    write_in_spans(rows, day, _behavior_source_path(lake, source), batch_id, ("outcome",), file_rows)


def read_behavior_source(source: str, lake: Lake, written: DataFrame, outcome: str = PARSED) -> DataFrame:
    """What one source brought to the staged behaviour table, with all columns of its intake."""
    return read_partition(_behavior_source_path(lake, source), written, outcome=outcome)


def read_behavior_log(
    spark: SparkSession, lake: Lake, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """The staged behaviour table, with the ``batch`` that brought each event.
    ``since`` and ``until`` limit the files that are read, not the rows."""
    log = read_or_none(spark, behavior_log_path(lake), BEHAVIOR_LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], BEHAVIOR_LOG_SCHEMA).select(*STAGED_BEHAVIOR_COLUMNS, "batch")
    log = log.where(F.col("outcome") == PARSED)
    if since is not None:
        log = log.where(F.col("last_slot") >= F.lit(as_utc(since).date()))
    if until is not None:
        log = log.where(F.col("first_slot") <= F.lit(as_utc(until).date()))
    return log.select(*STAGED_BEHAVIOR_COLUMNS, "batch")
