"""Tables stored by time, in files that follow the volume.

Rows carry a slot, such as their day.  A batch is written in folders that hold a span
of neighbouring slots each, so a few busy slots need no more files than their rows do,
and many quiet ones share a file.  The span is in the folder's name, so a reader opens
only the files whose span it asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.lake import overwrite_batch

#: Rows in a file, about 50 MB of narrow rows.
FILE_ROWS = 4_000_000
SPAN = ["first_slot", "last_slot"]


def plan_spans(rows: DataFrame, within: tuple[str, ...], file_rows: int) -> DataFrame:
    """``first_slot`` and ``last_slot`` of the span of each ``slot`` of ``rows``, and in
    how many ``files`` the span goes.  Slots share a span up to ``file_rows``; one with
    more has several files.  Values of the ``within`` columns have spans of their own."""
    slots = rows.groupBy(*within, "slot").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*within).orderBy("slot"))
    slots = slots.withColumn("span", F.floor((upto - 1) / file_rows))
    span = Window.partitionBy(*within, "span")
    return slots.select(
        *within,
        "slot",
        F.min("slot").over(span).alias("first_slot"),
        F.max("slot").over(span).alias("last_slot"),
        F.ceil(F.sum("n").over(span) / file_rows).alias("files"),
    )


def write_in_spans(
    rows: DataFrame, slot: Column, root: str, batch_id: int, within: tuple[str, ...] = (), file_rows: int = FILE_ROWS
) -> None:
    """Write one batch below ``root``, in folders by the ``within`` columns and the
    span; the same ``batch_id`` again replaces the batch."""
    rows = rows.withColumn("slot", slot).persist()  # made once, for the counts and the files
    keys = [*within, "slot"]
    # A row for each slot of time at most, so every task can hold them all.
    spans = F.broadcast(plan_spans(rows, within, file_rows).withColumnsRenamed({k: f"_{k}" for k in keys}))
    placed = rows.join(spans, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]))
    part = F.pmod(F.xxhash64(*rows.columns), F.col("files"))
    placed = placed.repartition(*within, "first_slot", part).drop("slot", "files", *[f"_{k}" for k in keys])
    overwrite_batch(placed, root, batch_id, (*within, *SPAN))
    rows.unpersist()


def busy_ranges(rows: DataFrame, slot: Column, most: int = 32) -> list[tuple[int, int]]:
    """At most so many ranges that hold all of the rows' numbered slots, divided at the
    widest gaps; empty without rows."""
    slots = rows.select(slot.alias("slot")).where("slot is not null").distinct()
    ends = slots.agg(F.min("slot"), F.max("slot")).first()
    if ends[0] is None:
        return []
    # One number for each slot of time, so a single task can order them.
    gaps = slots.select("slot", F.lag("slot").over(Window.orderBy("slot")).alias("before")).where("slot - before > 1")
    cuts = sorted((g.before, g.slot) for g in gaps.orderBy(F.expr("before - slot")).limit(most - 1).collect())
    return list(zip([ends[0], *(after for _, after in cuts)], [*(before for before, _ in cuts), ends[1]]))


def in_ranges(slot: Column, ranges: list[tuple[int, int]]) -> Column:
    """Whether a stored row's slot is in one of the ranges.  The span is asked too, so
    that files without such a row stay closed."""
    inside = [(F.col("first_slot") <= high) & (F.col("last_slot") >= low) & slot.between(low, high) for low, high in ranges]
    return reduce(Column.__or__, inside, F.lit(False))
