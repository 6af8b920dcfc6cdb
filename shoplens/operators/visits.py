"""Visits: runs of one user's actions without a long pause, and the orders made in them.

Time is cut into slots as long as the gap that ends a visit.  Actions of a user in one
slot always belong to the same visit, so they are counted per slot first.  Only slots
are then put in order, and a user has no more of them than the calendar, however many
actions an automated account sends.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.staging import STAGE_BEHAVIOR_LOG_SQL

#: A longer pause between two actions ends a visit.
VISIT_GAP = timedelta(minutes=30)
VISIT = ["user_author_id", "visit_start"]


def _micros(gap: timedelta) -> int:
    micros = gap // timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError("the gap must be longer than zero")
    return micros


def _slot(time: Column, gap: timedelta) -> Column:
    return time - F.pmod(time, F.lit(_micros(gap)))


def activity(behavior: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Actions by user, slot and product viewed (null for other actions): how many, and
    the first and last of them.  Times are in microseconds."""
    time = F.unix_micros("date")
    viewed = F.when(F.col("action") == "click", F.col("button_product_id"))
    known = behavior.where(F.col("user_author_id").isNotNull() & F.col("date").isNotNull())
    return known.groupBy("user_author_id", _slot(time, gap).alias("slot"), viewed.alias("viewed")).agg(
        F.count(F.lit(1)).alias("actions"), F.min(time).alias("first"), F.max(time).alias("last")
    )


def _slots_in_visits(active: DataFrame, gap: timedelta) -> DataFrame:
    """Each user's slots with the start and end of their visit."""
    slots = active.groupBy("user_author_id", "slot").agg(
        F.sum("actions").alias("actions"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    in_order = Window.partitionBy("user_author_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(pause.isNull() | (pause > _micros(gap)), F.col("first"))
    slots = slots.withColumn("begins", begins).withColumn(
        "visit_start", F.last("begins", ignorenulls=True).over(in_order)
    )
    visit = Window.partitionBy(*VISIT)
    return slots.select(*VISIT, "slot", "actions", F.max("last").over(visit).alias("visit_end"))


def visits(active: DataFrame, orders: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """user_author_id, visit_start, visit_end, actions, products_viewed and order_lines:
    one row per visit.  An order counts from the visit's first action until ``gap`` after
    its last.  ``active`` is the :func:`activity` for the same ``gap``; it is read three
    times, so it should be a stored table."""
    slots = _slots_in_visits(active, gap)
    spans = slots.groupBy(*VISIT, "visit_end").agg(F.sum("actions").alias("actions"))
    seen = active.where(F.col("viewed").isNotNull()).join(slots.select(*VISIT, "slot"), ["user_author_id", "slot"])
    seen = seen.groupBy(*VISIT).agg(F.count_distinct("viewed").alias("products_viewed"))

    # The action that an order follows within the gap lies in the order's slot or the one before.
    time = F.unix_micros("purchase_date")
    bought = orders.where(F.col("user_id").isNotNull() & F.col("purchase_date").isNotNull())
    bought = bought.groupBy(F.col("user_id").alias("user_author_id"), time.alias("bought")).agg(F.count(F.lit(1)).alias("lines"))
    own = _slot(F.col("bought"), gap)
    near = bought.withColumn("slot", F.explode(F.array(own, own - _micros(gap)))).join(slots, ["user_author_id", "slot"])
    inside = F.col("bought").between(F.col("visit_start"), F.col("visit_end") + _micros(gap))
    ordered = near.where(inside).select(*VISIT, "bought", "lines").distinct()  # both slots may be of one visit
    ordered = ordered.groupBy(*VISIT).agg(F.sum("lines").alias("order_lines"))

    none = F.lit(0).cast("bigint")
    return spans.join(seen, VISIT, "left").join(ordered, VISIT, "left").select(
        "user_author_id",
        F.timestamp_micros("visit_start").alias("visit_start"),
        F.timestamp_micros("visit_end").alias("visit_end"),
        "actions",
        F.coalesce("products_viewed", none).alias("products_viewed"),
        F.coalesce("order_lines", none).alias("order_lines"),
    )


# DuckDB statement used to check the Spark job (default gap).
USER_SESSIONS_SQL = f"""
WITH acts AS (
  SELECT *, date - lag(date) OVER (PARTITION BY user_author_id ORDER BY date) AS pause
  FROM ({STAGE_BEHAVIOR_LOG_SQL}) WHERE user_author_id IS NOT NULL AND date IS NOT NULL
), runs AS (
  SELECT *, sum(CASE WHEN pause <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_author_id ORDER BY date) AS run
  FROM acts
), visits AS (
  SELECT user_author_id, min(date) AS visit_start, max(date) AS visit_end, count(*) AS actions,
         count(DISTINCT CASE WHEN action = 'click' THEN button_product_id END) AS products_viewed
  FROM runs GROUP BY user_author_id, run
)
SELECT user_author_id, visit_start, visit_end, actions, products_viewed, count(o.id) AS order_lines
FROM visits LEFT JOIN order_data o ON o.user_id = user_author_id
  AND o.purchase_date >= visit_start AND o.purchase_date <= visit_end + INTERVAL 30 MINUTE
GROUP BY ALL
"""
