"""The reward service as a stream.

Each micro-batch stores its purchases, then decides again only what they can
change.  For a (shop_id, user_id) with new purchases, decisions before the
earliest of them stand.  From there on the batch rule of
:mod:`shoplens.operators.rewards` runs over the stored purchases, with the
history it needs: one rule interval back, cut at the last coupon.  Decisions
that differ from the stored ones are written as changes: ``+1`` for a coupon
that is now due, ``-1`` for one that a late purchase withdrew.

However late a purchase arrives, the coupon table (the net of all changes)
equals the rule applied in event order: purchase_date, then price.  A batch of
recent purchases reads only recent ones back, as the time bound reaches the
Parquet scan; a late purchase makes its batch read further.  Reward messages are
sent for ``+1`` rows only; a message that was sent cannot be recalled.

Every output lands in folders named by batch id, so a replayed batch rewrites
its own output and a restart neither loses nor repeats coupons.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplens.functions import MICROS_PER_SECOND
from shoplens.lake import Lake, batch_folder, overwrite_batch, read_or_none
from shoplens.operators.feeds import coupon_messages
from shoplens.operators.rewards import DEFAULT_RULES, KEY, coupons

STREAM_COUPON_SCHEMA = "shop_id bigint, user_id bigint, coupon_time timestamp, price bigint"

#: A purchase's place in its key's walk: time in microseconds, price, and a
#: number that tells equal purchases apart, later batches behind earlier ones.
PLACE = ["micros", "price", "id"]


def _numbered(purchases: DataFrame, batch_id: int) -> DataFrame:
    """The batch's usable purchases, equal ones numbered."""
    usable = purchases.select(*KEY, F.unix_micros("purchase_date").alias("micros"), "price").dropna()
    equal = Window.partitionBy(*KEY, "micros", "price").orderBy(F.lit(0))
    return usable.withColumn("id", F.lit(batch_id << 32).cast("bigint") + F.row_number().over(equal))


def _standing(changes: DataFrame) -> DataFrame:
    """Coupons that were issued and not withdrawn."""
    net = changes.groupBy(*KEY, *PLACE).agg(F.sum("change").alias("net"))
    return net.where(F.col("net") > 0).drop("net")


def _changes(
    stored: DataFrame, standing: DataFrame | None, new: DataFrame, rules: Mapping[str, tuple[int, int]], horizon: int
) -> DataFrame:
    """Decisions that ``new`` purchases change, given the ``stored`` purchases
    (``new`` included) and the coupons ``standing`` before them."""
    place = F.struct(*PLACE)
    first = new.groupBy(*KEY).agg(F.min(place).alias("first"))
    history = stored.join(first, KEY).where(F.col("micros") >= F.col("first.micros") - F.lit(horizon))
    if standing is not None:
        issued = standing.join(first, KEY)
        resets = issued.where(place < F.col("first")).groupBy(*KEY).agg(F.max(place).alias("reset"))
        history = history.join(resets, KEY, "left").where(F.col("reset").isNull() | (place > F.col("reset")))
    rows = history.select(*KEY, *PLACE, F.timestamp_micros("micros").alias("purchase_date"))
    due = coupons(rows, rules, ties=("price", "id")).select(
        *KEY, F.unix_micros("coupon_time").alias("micros"), "price", F.col("order_id").alias("id"), F.lit(1).alias("change")
    )
    if standing is not None:
        open_again = issued.where(place >= F.col("first")).select(*KEY, *PLACE, F.lit(-1).alias("change"))
        due = due.unionByName(open_again)
    return due.groupBy(*KEY, *PLACE).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def coupon_stream(
    purchases: DataFrame, lake: Lake, rules: Mapping[str, tuple[int, int]] = DEFAULT_RULES
) -> DataStreamWriter:
    """``purchases``: streaming typed purchases (the valid purchase messages)."""
    purchases_root = lake.staging("coupon_purchases")
    changes_root = lake.processed("coupon_changes")
    outbox_root = lake.outbox("coupon_stream")
    horizon = max(seconds for _, seconds in rules.values()) * MICROS_PER_SECOND

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        overwrite_batch(_numbered(batch, batch_id), purchases_root, batch_id)
        new = spark.read.parquet(batch_folder(purchases_root, batch_id))
        earliest = new.agg(F.min("micros")).first()[0]
        if earliest is None:
            return
        recent = F.col("micros") >= earliest - horizon
        stored = spark.read.parquet(purchases_root).where(recent & (F.col("batch") <= batch_id))
        written = read_or_none(spark, changes_root)
        standing = None if written is None else _standing(written.where(recent & (F.col("batch") < batch_id)))
        overwrite_batch(_changes(stored, standing, new, rules, horizon), changes_root, batch_id)
        issued = spark.read.parquet(batch_folder(changes_root, batch_id)).where(F.col("change") > 0)
        messages = coupon_messages(issued.withColumn("coupon_time", F.timestamp_micros("micros")))
        messages.select("message").write.mode("overwrite").text(batch_folder(outbox_root, batch_id))

    return (
        purchases.writeStream.foreachBatch(write)
        .option("checkpointLocation", lake.checkpoint("coupon_stream"))
    )


def read_coupons(spark: SparkSession, lake: Lake) -> DataFrame:
    """The coupon table: one row per coupon that stands."""
    changes = read_or_none(spark, lake.processed("coupon_changes"))
    if changes is None:
        return spark.createDataFrame([], STREAM_COUPON_SCHEMA)
    return _standing(changes).select(*KEY, F.timestamp_micros("micros").alias("coupon_time"), "price")
