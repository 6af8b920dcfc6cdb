"""Running streaming queries to completion."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, timeout_seconds: float | None = None) -> StreamingQuery:
    """Process everything available now in bounded micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception():
        raise query.exception()
    return query
