"""Mix sources to target weights by weighted fair queueing.

Each source's documents are put in a random but repeatable order.  A document's
virtual finish time is the number of words its source has sent up to its end,
divided by the source's target.  Sorted by that time over all sources, every
prefix of the mix holds the sources in proportion to their targets; it ends
where the total budget is reached.  A source whose target is above its size is
sent again, up to ``MAX_REPEATS`` times in all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import corpus_table, saved

#: How often a document may appear in the mix.
MAX_REPEATS = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = [1, 2, 3]

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int] = WEIGHTS) -> DataFrame:
    """Words each source shall give; the targets add up to all words there are.

    ``sizes`` has a row for each document with ``source`` and ``size``.  Sources
    sorted by name (null last) get the weights in turn.  No target exceeds
    MAX_REPEATS times the source's size: what is above goes to the others by
    weight, until all fit.  Returns source, documents, source_size, target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # The sources that fill up first have the least room for their weight.  With
    # the first k full, the rest shares what is left at one level; the right
    # level is the smallest that leaves each of the rest within its room.
    room = F.col("source_size") * MAX_REPEATS
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    ) / F.sum("weight").over(rest)
    fits = F.when(level * F.col("weight") <= room, level)
    return (
        sources.withColumn("level", fits)
        .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), room / F.col("weight"))).over(everything))
        .select(
            "source", "documents", "source_size",
            F.least(room.cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def plan_mix(documents: DataFrame, weights: list[int] = WEIGHTS, seed: int = 0) -> tuple[DataFrame, float]:
    """When each document would finish, and the time at which the mix ends.

    The table has doc_id, source, text_key (hash of the text), size, source_size,
    target and ``finish``: the document's times in its first and later turns,
    null for one without words.  Rows with equal id, source and text are one
    row here, counted in ``copies``, and finish together.  All copies that
    finish by the returned time together fill the budget.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"),
        "source",
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = rows.groupBy("doc_id", "source", "text_key", "size").agg(F.count(F.lit(1)).alias("copies"))
    rows = saved(rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key")), "mix-sizes")
    sizes = rows.select("source", (F.col("size") * F.col("copies")).alias("size"))
    sources = saved(source_targets(sizes, weights), "mix-sources")
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null is a source as well
    sources = sources.select(name.alias("name"), "documents", "source_size", "target")
    # A source of n documents is summed up in about sqrt(n) lots of sqrt(n).
    lots = F.ceil(F.sqrt("documents")).cast("long")
    dealt = rows.withColumn("name", name).withColumn("words", F.col("size") * F.col("copies")).join(F.broadcast(sources), "name")
    dealt = dealt.withColumn("lot", F.floor((F.shiftrightunsigned("draw", 32) / F.lit(2.0**32)) * lots))
    earlier = Window.partitionBy("name").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("name", "lot").agg(F.sum("words").alias("words"))
    sums = sums.select("name", "lot", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("sent"))
    within = Window.partitionBy("name", "lot").orderBy(F.shiftrightunsigned("draw", 32), "draw", "doc_id", "size")
    sent = F.col("sent") + F.sum("words").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    finish = F.transform(turns, lambda k: (k * F.col("source_size") + F.col("end")) / F.col("target"))
    timed = dealt.join(sums, ["name", "lot"]).withColumn("end", sent)
    timed = timed.withColumn("finish", F.when(F.col("size") > 0, finish))
    columns = ["doc_id", "source", "text_key", "copies", "size"]
    timed = saved(timed.select(*columns, "source_size", "target", "finish"), "mix-times")
    return timed, _end_of_mix(timed, sources)


def _end_of_mix(timed: DataFrame, sources: DataFrame) -> float:
    """The latest finish time up to which all copies fit in the budget."""
    total = sources.agg(F.sum("source_size"), F.sum("documents")).first()
    budget, documents = total[0] or 0, total[1] or 0
    copies = timed.select((F.col("size") * F.col("copies")).alias("size"), F.explode("finish").alias("finish"))
    # The queue sends words at an even rate, so equal spans of time are equal lots.
    span = F.floor(F.col("finish") * max(1, round(documents**0.5)))
    by_span = copies.groupBy(span.alias("span")).agg(F.sum("size").alias("words"))
    total = F.sum("words").over(Window.orderBy("span"))
    cut = by_span.select("span", (total - F.col("words")).alias("before"), total.alias("after"))
    cut = cut.where(F.col("after") > budget).orderBy("span").limit(1).first()
    if cut is None:
        return float("inf")
    inside = copies.where(span == cut["span"]).groupBy("finish").agg(F.sum("size").alias("words"))
    total = F.lit(cut["before"]) + F.sum("words").over(Window.orderBy("finish"))
    late = inside.select("finish", total.alias("after")).where(F.col("after") > budget).agg(F.min("finish")).first()[0]
    # Everything strictly before the first copy that doesn't fit.
    return math.nextafter(late, -math.inf)


def taken_copies(end: float) -> Column:
    """How often a document of plan_mix appears in the mix."""
    return F.coalesce(F.size(F.filter("finish", lambda t: t <= end)), F.lit(0))


def mix_documents(documents: DataFrame, weights: list[int] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``documents``, repeated as planned and sorted by
    virtual finish time.  Documents without a word are in no mix."""
    timed, end = plan_mix(documents, weights, seed)
    times = timed.select(
        F.struct("doc_id", "source", "text_key").alias("of"), F.filter("finish", lambda t: t <= end).alias("times")
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("text_key")).alias("id"),
    )
    mixed = rows.join(times, F.col("id").eqNullSafe(F.col("of"))).select("row", F.explode("times").alias("time"))
    return mixed.orderBy("time").select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    timed, end = plan_mix(corpus_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * taken_copies(end)).cast("long")
    rows = timed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
