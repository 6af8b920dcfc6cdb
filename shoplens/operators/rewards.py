"""Loyalty coupons from each customer's rolling spend at one shop.

The rule, per (shop_id, user_id), walking purchases in order of purchase_date
then id: each purchase joins the key's history; a rule (threshold, seconds)
holds when the history's prices within ``seconds`` before the purchase (edges
included) add up to at least ``threshold``; if any rule holds the purchase
yields a coupon and the key's whole history is cleared.

How it runs on Spark:

1. ``trailing_spend``: spend per rule without any reset.  A purchase adds its
   price when it happens and takes it away when the rule's interval has passed,
   so one running sum gives every interval's spend, however many purchases lie
   in it.  The sum runs per key *and* time bucket; every row near a bucket's end
   is copied into the next bucket as read-only context (a halo as wide as the
   longest rule), so sums are exact and a hot key is split across as many tasks
   as it has buckets.
2. With a reset the history is a subset, so only purchases whose no-reset
   spend meets a rule can yield a coupon.  Purchases that lie within the
   longest rule interval before such a candidate are the only ones that can
   matter; the time of the next candidate (same halo trick) marks them.
3. A coupon depends on the one before it, so a key is a chain.  It is cut into blocks
   of time that know the purchases one rule interval before them.  Every block works
   out, for each purchase that its history could start with, where the history then
   starts in the next block.  These few numbers are followed from block to block.
4. With its real start known, each block lists its coupons.  A key that never pauses
   is thus walked by as many tasks as it has blocks, and a task holds one at a time.

Prices must be zero or more: step 2 relies on a reset never raising the spend.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MICROS_PER_SECOND
from shoplens.sources.purchase_queue import INGEST_PURCHASE_QUEUE_SQL

#: Default reward rules: name -> (threshold in currency units, interval in seconds).
DEFAULT_RULES: dict[str, tuple[int, int]] = {"short": (50_000, 600), "long": (100_000, 21_600)}

COUPON_SCHEMA = "shop_id bigint, user_id bigint, order_id bigint, coupon_time timestamp, price bigint"
KEY = ["shop_id", "user_id"]


def _eligible(orders: DataFrame) -> DataFrame:
    return orders.where(
        F.col("shop_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("purchase_date").isNotNull()
        & F.col("price").isNotNull()
    ).select("id", "shop_id", "user_id", "purchase_date", "price", F.unix_micros("purchase_date").alias("_t"))


def _bucket_micros(horizon: int, bucket_seconds: int | None) -> int:
    bucket = (bucket_seconds or 2 * horizon // MICROS_PER_SECOND) * MICROS_PER_SECOND
    if bucket < horizon:
        raise ValueError("bucket must be at least as long as the longest rule interval")
    return bucket


def _with_halo(rows: DataFrame, horizon: int, bucket: int, forward: bool) -> DataFrame:
    """Each row in its own time bucket plus, when it lies within ``horizon`` of
    a bucket edge, a context copy in the neighbouring bucket (the previous one
    for forward-looking frames, the next one for trailing frames)."""
    t = F.col("_t")
    own = (t - F.pmod(t, F.lit(bucket))) / F.lit(bucket)
    own = own.cast("bigint")
    if forward:
        near = F.col("_t") < own * F.lit(bucket) + F.lit(horizon)
        other = own - 1
    else:
        near = F.col("_t") >= (own + 1) * F.lit(bucket) - F.lit(horizon)
        other = own + 1
    copies = F.array(
        F.struct(own.alias("b"), F.lit(False).alias("ctx")),
        F.when(near, F.struct(other.alias("b"), F.lit(True).alias("ctx"))),
    )
    return (
        rows.select("*", F.explode(copies).alias("_copy"))
        .where(F.col("_copy").isNotNull())
        .select("*", F.col("_copy.b").alias("_bucket"), F.col("_copy.ctx").alias("_ctx"))
        .drop("_copy")
    )


def _meets(spends: Mapping[str, Column], rules: Mapping[str, tuple[int, int]]) -> Column:
    cond = None
    for name, (threshold, _) in rules.items():
        test = spends[name] >= F.lit(threshold)
        cond = test if cond is None else cond | test
    return cond


def trailing_spend(
    orders: DataFrame,
    rules: Mapping[str, tuple[int, int]] = DEFAULT_RULES,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """id, shop_id, user_id, purchase_date, price, ``spend_<rule>`` per rule
    and ``meets_rule``: spend of the key over each rule's trailing interval
    (the purchase itself and every purchase at the same instant included),
    with no reset."""
    horizon = max(seconds for _, seconds in rules.values()) * MICROS_PER_SECOND
    bucket = _bucket_micros(horizon, bucket_seconds)
    halo = _with_halo(_eligible(orders), horizon, bucket, forward=False).repartition(*KEY, "_bucket")
    happens = F.struct(F.col("_t").alias("at"), F.lit(True).alias("real"), *[F.col("price").alias(n) for n in rules])
    expiries = [
        F.struct(
            (F.col("_t") + F.lit(seconds * MICROS_PER_SECOND + 1)).alias("at"),
            F.lit(False).alias("real"),
            *[(-F.col("price") if n == name else F.lit(0).cast("bigint")).alias(n) for n in rules],
        )
        for name, (_, seconds) in rules.items()
    ]
    events = halo.select("*", F.explode(F.array(happens, *expiries)).alias("_event")).select(
        "*", F.col("_event.at").alias("_at")
    )
    until_now = (
        Window.partitionBy(*KEY, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spends = [F.sum(F.col("_event")[n]).over(until_now).cast("bigint").alias(f"spend_{n}") for n in rules]
    spend_cols = {name: F.col(f"spend_{name}") for name in rules}
    return (
        events.select("*", *spends)
        .where(F.col("_event.real") & ~F.col("_ctx"))
        .select(
            "id",
            "shop_id",
            "user_id",
            "purchase_date",
            "price",
            *[f"spend_{n}" for n in rules],
            _meets(spend_cols, rules).alias("meets_rule"),
            "_t",
        )
    )


def _relevant_rows(
    spend: DataFrame, horizon: int, bucket: int
) -> DataFrame:
    """Rows within ``horizon`` before some candidate of the same key."""
    marked = spend.select(*KEY, "id", "price", "_t", F.col("meets_rule").cast("int").alias("_cand"))
    halo = _with_halo(marked, horizon, bucket, forward=True)
    from_here = (
        Window.partitionBy(*KEY, "_bucket")
        .orderBy(F.desc("_t"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    upcoming = F.min(F.when(F.col("_cand") == 1, F.col("_t"))).over(from_here)
    flagged = halo.select("*", upcoming.alias("_next"))
    return flagged.where(~F.col("_ctx") & (F.col("_next") - F.col("_t") <= horizon)).select(*KEY, "id", "price", "_t", "_cand")


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of sorted ``batches``, cut only between groups of equal ``keys``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        of_row = batch[keys].to_numpy()
        cut = int(np.flatnonzero((of_row == of_row[-1]).all(axis=1))[0])
        if held and (cut or (held[-1][keys].to_numpy()[-1] != of_row[0]).any()):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


class _Blocks:
    """Purchases of several blocks, each sorted by time, and where coupons fall."""

    def __init__(self, rows: pd.DataFrame, rules: Mapping[str, tuple[int, int]]):
        of_row = rows[[*KEY, "_bucket"]].to_numpy()
        self.first = np.flatnonzero(np.append(True, (of_row[1:] != of_row[:-1]).any(axis=1)))
        self.end = np.append(self.first[1:], len(rows))
        self.size = self.end - self.first
        self.t = rows["_t"].to_numpy(np.int64)
        self.context = rows["_ctx"].to_numpy(bool)
        self.next = self._next_coupons(rows["price"].to_numpy(np.int64), rules)
        # After a coupon the history starts at the next purchase.
        last = np.zeros(len(rows), bool)
        last[self.end - 1] = True
        self.following = np.where(last, len(rows), np.append(self.next[1:], len(rows)))

    def _next_coupons(self, price: np.ndarray, rules: Mapping[str, tuple[int, int]]) -> np.ndarray:
        """For a history that starts with each purchase, the one that first meets a
        rule; the number of rows if none in the block does."""
        n, here = len(price), np.arange(len(price))
        # All blocks on one line of time, further apart than any interval.
        passed = self.t - np.repeat(self.t[self.first], self.size)
        apart = passed.max() + max(seconds for _, seconds in rules.values()) * MICROS_PER_SECOND + 1
        line = passed + np.repeat(np.arange(len(self.first)) * apart, self.size)
        total = np.append(0, np.cumsum(price))
        found = np.full(n, n)
        for threshold, seconds in rules.values():
            low = np.searchsorted(line, line - seconds * MICROS_PER_SECOND)
            meets = total[1:] - total[low] >= threshold
            upcoming = np.append(np.minimum.accumulate(np.where(meets, here, n)[::-1])[::-1], n)
            # The whole history adds up from here on.  If it reaches back further than
            # the interval by then, its start no longer matters.
            reached = np.maximum(np.searchsorted(total, total[:-1] + threshold) - 1, here)
            found = np.minimum(found, np.where(np.append(low, n)[reached] <= here, reached, upcoming[reached]))
        return np.where(found < np.repeat(self.end, self.size), found, n)


def _steps(rules: Mapping[str, tuple[int, int]], horizon: int, bucket: int):
    """For every block, where the history starts in the next one, by where it starts here.

    Both are counted in purchases of the ``horizon`` before the block's own time, which
    two neighbours share.  A later start never leads to an earlier one, so few rows,
    those at which the next start changes, tell the whole relation."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, [*KEY, "_bucket"]):
            blocks = _Blocks(rows, rules)
            n = len(rows)
            last = np.append(np.where(blocks.following < n, blocks.following, np.arange(n)), n)
            while (last[last] != last).any():
                last = last[last]
            own = np.flatnonzero(~blocks.context & np.append(True, blocks.context[:-1]))
            own = np.union1d(own, blocks.first[~blocks.context[blocks.first]])
            start = np.union1d(np.flatnonzero(blocks.context), own)
            block = np.searchsorted(blocks.first, start, side="right") - 1
            shared = (rows["_bucket"].to_numpy(np.int64)[blocks.first] + 1) * bucket - horizon
            before = np.add.reduceat(blocks.t < np.repeat(shared, blocks.size), blocks.first)
            coupon = last[blocks.next[start]]
            after = np.where(coupon < n, np.maximum(coupon + 1 - (blocks.first + before)[block], 0), 0)
            changes = after != np.where(np.append(True, block[1:] != block[:-1]), 0, np.append(0, after[:-1]))
            at = rows.iloc[start[changes]]
            yield at[KEY].assign(
                _bucket=at["_bucket"], _start=(start - blocks.first[block])[changes], _next=after[changes]
            )

    return run


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each key's steps from block to block: where the history really starts."""
    now, start, following = None, 0, 0
    for batch in batches:
        found = []
        for shop, user, bucket, begin, after in batch[[*KEY, "_bucket", "_start", "_next"]].itertuples(index=False):
            if (shop, user, bucket) != now:
                if now and following:
                    found.append((*now[:2], now[2] + 1, following))
                start = following if now and (shop, user, bucket - 1) == now else 0
                now, following = (shop, user, bucket), 0
            if begin <= start:
                following = after
        yield pd.DataFrame(found, columns=[*KEY, "_bucket", "_start"], dtype="int64")
    if now and following:
        yield pd.DataFrame([(*now[:2], now[2] + 1, following)], columns=[*KEY, "_bucket", "_start"])


def _walk(rules: Mapping[str, tuple[int, int]]):
    """The coupons of every block, whose history starts ``_start`` purchases in."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, [*KEY, "_bucket"]):
            blocks = _Blocks(rows, rules)
            following, earned = blocks.following.tolist(), []
            start = blocks.first + rows["_start"].to_numpy(np.int64)[blocks.first]
            for coupon in blocks.next[start[start < blocks.end]].tolist():
                while coupon < len(rows):
                    earned.append(coupon)
                    coupon = following[coupon]
            hits = rows.iloc[earned]
            yield hits[~hits["_ctx"]].assign(coupon_time=lambda r: pd.to_datetime(r["_t"], unit="us", utc=True)).rename(
                columns={"id": "order_id"}
            )[[*KEY, "order_id", "coupon_time", "price"]]

    return run


def coupons(
    orders: DataFrame,
    rules: Mapping[str, tuple[int, int]] = DEFAULT_RULES,
    bucket_seconds: int | None = None,
    ties: tuple[str, ...] = ("id",),
) -> DataFrame:
    """shop_id, user_id, order_id, coupon_time, price: one row per coupon.
    Purchases of one instant are walked in the order of the ``ties`` columns
    (``id``, ``price``)."""
    horizon = max(seconds for _, seconds in rules.values()) * MICROS_PER_SECOND
    bucket = _bucket_micros(horizon, bucket_seconds)
    spend = trailing_spend(orders, rules, bucket_seconds)
    blocks = _with_halo(_relevant_rows(spend, horizon, bucket), horizon, bucket, forward=False)
    blocks = blocks.drop("_cand").repartition(*KEY, "_bucket")
    order = [*KEY, "_bucket", "_t", *ties]
    where = "shop_id bigint, user_id bigint, _bucket bigint, _start bigint"
    steps = blocks.sortWithinPartitions(*order).mapInPandas(_steps(rules, horizon, bucket), f"{where}, _next bigint")
    steps = steps.repartition(*KEY).sortWithinPartitions(*KEY, "_bucket", "_start")
    started = blocks.join(steps.mapInPandas(_chain, where), [*KEY, "_bucket"], "left").fillna(0, ["_start"])
    return started.sortWithinPartitions(*order).mapInPandas(_walk(rules), COUPON_SCHEMA)


def trailing_spend_report(
    orders: DataFrame, rules: Mapping[str, tuple[int, int]] = DEFAULT_RULES
) -> DataFrame:
    """The trailing-spend table without internal columns."""
    return trailing_spend(orders, rules).drop("_t")


def coupon_reconciliation(
    orders: DataFrame, purchases: DataFrame, rules: Mapping[str, tuple[int, int]] = DEFAULT_RULES
) -> DataFrame:
    """shop_id, user_id, coupon_time, due, given: coupons that ``orders`` earn
    beside those that ``purchases`` (decoded messages, without ids) led to.
    Both sides are walked by time, then price."""
    messages = purchases.withColumn("id", F.lit(0).cast("bigint"))
    sides = [
        coupons(rows, rules, ties=("price",)).select(
            *KEY, "coupon_time", F.lit(due).alias("_due"), F.lit(1 - due).alias("_given")
        )
        for rows, due in ((orders, 1), (messages, 0))
    ]
    return sides[0].unionByName(sides[1]).groupBy(*KEY, "coupon_time").agg(
        F.sum("_due").alias("due"), F.sum("_given").alias("given")
    )


# DuckDB statements used to check the Spark jobs (default rules).
TRAILING_SPEND_SQL = """
SELECT id, shop_id, user_id, purchase_date, price, spend_short, spend_long,
       spend_short >= 50000 OR spend_long >= 100000 AS meets_rule
FROM (
  SELECT id, shop_id, user_id, purchase_date, price,
         CAST(sum(price) OVER (PARTITION BY shop_id, user_id ORDER BY purchase_date
              RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS BIGINT) AS spend_short,
         CAST(sum(price) OVER (PARTITION BY shop_id, user_id ORDER BY purchase_date
              RANGE BETWEEN INTERVAL 21600 SECONDS PRECEDING AND CURRENT ROW) AS BIGINT) AS spend_long
  FROM order_data
  WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND purchase_date IS NOT NULL
    AND price IS NOT NULL)
"""

# The rule as a recursive walk: each step moves one purchase forward within a
# key and either keeps or moves the reset point.
COUPON_BACKFILL_SQL = """
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, user_id ORDER BY purchase_date, id) AS rn
  FROM order_data
  WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND purchase_date IS NOT NULL
    AND price IS NOT NULL
), walk(shop_id, user_id, rn, last_reset, id, purchase_date) AS (
  SELECT DISTINCT shop_id, user_id, 0::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMPTZ FROM p
  UNION ALL
  SELECT p.shop_id, p.user_id, p.rn,
         CASE WHEN (
           SELECT coalesce(sum(q.price) FILTER (q.purchase_date >= p.purchase_date - INTERVAL 600 SECONDS), 0) >= 50000
               OR coalesce(sum(q.price) FILTER (q.purchase_date >= p.purchase_date - INTERVAL 21600 SECONDS), 0) >= 100000
           FROM p AS q
           WHERE q.shop_id = p.shop_id AND q.user_id = p.user_id
             AND q.rn > w.last_reset AND q.rn <= p.rn
         ) THEN p.rn ELSE w.last_reset END,
         p.id, p.purchase_date
  FROM walk AS w JOIN p ON p.shop_id = w.shop_id AND p.user_id = w.user_id AND p.rn = w.rn + 1
)
SELECT shop_id, user_id, id AS order_id, purchase_date AS coupon_time
FROM walk WHERE rn > 0 AND last_reset = rn
"""

COUPON_MESSAGES_SQL = f"""
SELECT user_id, shop_id AS store_id, CAST(floor(epoch_us(coupon_time) / 1000000) AS BIGINT) AS timestamp,
       '{{"user_id":' || user_id || ',"store_id":' || shop_id || ',"timestamp":'
         || CAST(floor(epoch_us(coupon_time) / 1000000) AS BIGINT) || '}}' AS message
FROM ({COUPON_BACKFILL_SQL})
"""


def coupons_by_price_sql(purchases: str) -> str:
    """The same walk over the rows of a statement, purchases of one instant by price."""
    return f"""
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, user_id ORDER BY purchase_date, price) AS rn
  FROM ({purchases})
), walk(shop_id, user_id, rn, last_reset, price, purchase_date) AS (
  SELECT DISTINCT shop_id, user_id, 0::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMPTZ FROM p
  UNION ALL
  SELECT p.shop_id, p.user_id, p.rn,
         CASE WHEN (
           SELECT coalesce(sum(q.price) FILTER (q.purchase_date >= p.purchase_date - INTERVAL 600 SECONDS), 0) >= 50000
               OR coalesce(sum(q.price) FILTER (q.purchase_date >= p.purchase_date - INTERVAL 21600 SECONDS), 0) >= 100000
           FROM p AS q
           WHERE q.shop_id = p.shop_id AND q.user_id = p.user_id
             AND q.rn > w.last_reset AND q.rn <= p.rn
         ) THEN p.rn ELSE w.last_reset END,
         p.price, p.purchase_date
  FROM walk AS w JOIN p ON p.shop_id = w.shop_id AND p.user_id = w.user_id AND p.rn = w.rn + 1
)
SELECT shop_id, user_id, purchase_date AS coupon_time, price FROM walk WHERE rn > 0 AND last_reset = rn
"""


_ELIGIBLE_ORDERS_SQL = """
SELECT shop_id, user_id, purchase_date, price FROM order_data
WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND purchase_date IS NOT NULL AND price IS NOT NULL
"""

COUPON_RECONCILIATION_SQL = f"""
SELECT shop_id, user_id, coupon_time, sum(due)::BIGINT AS due, sum(given)::BIGINT AS given FROM (
  SELECT shop_id, user_id, coupon_time, 1 AS due, 0 AS given FROM ({coupons_by_price_sql(_ELIGIBLE_ORDERS_SQL)})
  UNION ALL
  SELECT shop_id, user_id, coupon_time, 0, 1 FROM ({coupons_by_price_sql(INGEST_PURCHASE_QUEUE_SQL)}))
GROUP BY 1, 2, 3
"""
