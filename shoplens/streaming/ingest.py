"""Streaming intake: log files, webhook posts and purchase queues.

Each stream classifies rows exactly as the batch intake does.  Behaviour events go
to the staged behaviour table, in folders named by source and batch, which a
replayed batch replaces.  The others are appended through Spark's file sink,
partitioned by ``outcome`` (and ``kind`` for the application logs); its commit log
makes every micro-batch land exactly once across restarts, and batch readers of the
sink folder see only committed files.  File sources remember which files they have read, so a restarted
stream skips loaded files and a file redelivered under a new name loads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoplens.lake import Lake
from shoplens.plans import intake


def _file_sink(rows: DataFrame, path: str, checkpoint: str, partitions: tuple[str, ...]) -> DataStreamWriter:
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*partitions)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )


def behavior_log_stream(rows: DataFrame, source: str, lake: Lake) -> DataStreamWriter:
    """Add the streaming intake ``rows`` of one source to the staged behaviour
    table.  Each source has its own checkpoint and its own folders there."""
    return rows.writeStream.foreachBatch(
        lambda batch, batch_id: intake.write_behavior_log(batch, source, lake, batch_id)
    ).option("checkpointLocation", lake.checkpoint(f"behavior_log_{source}"))


def purchase_intake_stream(messages: DataFrame, lake: Lake) -> DataStreamWriter:
    """``messages``: streaming (queue, published_at, body) from every shop queue."""
    return _file_sink(
        intake.purchase_intake(messages),
        intake.purchase_path(lake),
        lake.checkpoint("purchase_intake"),
        ("outcome",),
    )


def app_log_intake_stream(lines: DataFrame, lake: Lake) -> DataStreamWriter:
    """``lines``: streaming (file_name, line_no, line) of audit, failure and
    debug logs; the three staged tables are the ``kind`` partitions."""
    return _file_sink(
        intake.app_log_intake(lines),
        intake.app_log_path(lake),
        lake.checkpoint("app_log_intake"),
        ("kind", "outcome"),
    )
