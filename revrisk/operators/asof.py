"""Point-in-time seller history: facts known strictly before a cutoff.

A seller's history is a stream of additive events:

* an order event (+1 order) at each of the seller's orders' purchase time,
* a delivery event (+1 delivery, +1 late if the delivered date is after the
  estimated date) at the delivery time,
* review events at each review's creation time. An order's first scored
  review adds its score and one rated order; a later revision adds only the
  score difference, so at any cutoff each order counts with its latest score.

A cutoff's history is then the sum of all events strictly before it. Doing
that with one window per seller would put a busy seller's whole history in
one task. Instead the sums are split at time buckets:

1. totals per (seller, bucket), combined map-side;
2. a running sum over each seller's buckets, whose count is bounded by the
   time span over the bucket width, not by the data volume;
3. a RANGE window inside each (seller, bucket) for events strictly earlier
   than the cutoff (RANGE, so events at the same instant are excluded).

A probe's value is (2) for its bucket plus (3). Tenure needs no window: the
seller's first order is earlier than a cutoff exactly when the seller's
global first purchase is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revrisk.functions.times import parse_time_text
from revrisk.operators.rollups import distinct_rows

# A seller has few events an hour. A month holds enough of them for its totals
# to be much fewer rows, and still splits up the history of a busy seller.
DEFAULT_BUCKET_SECONDS = 30 * 86400

HISTORY_COLUMNS = ("seller_order_volume", "seller_avg_rating", "seller_late_delivery_rate", "seller_tenure_days")

EVENT_SUMS = ("e_orders", "e_score_sum", "e_rated", "e_late", "e_delivered")


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)


def seller_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order, seller) pairs of orders that exist, with parsed times,
    dealt by order."""
    named = F.col("order_id").isNotNull() & F.col("seller_id").isNotNull() & (F.col("seller_id") != "")
    pairs = distinct_rows(items.select("order_id", "seller_id").where(named), "order_id")
    times = orders.select(
        "order_id",
        parse_time_text("order_purchase_timestamp").alias("purchase"),
        parse_time_text("order_delivered_customer_date").alias("delivered"),
        parse_time_text("order_estimated_delivery_date").alias("estimated"),
    )
    return pairs.join(distinct_rows(times, "order_id"), "order_id", "inner")


def review_revisions(reviews: DataFrame) -> DataFrame:
    """Per order, the score changes over time: one row per review date at
    which the order's latest non-null score is set, with the added score
    and 1 for the order's first scored review (else 0)."""
    date = parse_time_text("review_creation_date")
    scored = reviews.select("order_id", "review_id", "review_score", date.alias("rdate")).where(
        F.col("order_id").isNotNull() & F.col("rdate").isNotNull() & F.col("review_score").isNotNull()
    )
    # Same-date ties go to the larger review id, then the lower score. Dealt by
    # order once, the rows stay where they are up to the join with the orders.
    winner = scored.repartition("order_id").groupBy("order_id", "rdate").agg(
        F.max(F.struct(F.col("review_id"), (-F.col("review_score")).alias("neg"), F.col("review_score"))).alias("w")
    )
    w = Window.partitionBy("order_id").orderBy("rdate")
    prev = F.lag("score").over(w)
    return (
        winner.select("order_id", "rdate", F.col("w.review_score").cast("double").alias("score"))
        .withColumn("d_score", F.col("score") - F.coalesce(prev, F.lit(0.0)))
        .withColumn("d_rated", F.when(prev.isNull(), F.lit(1)).otherwise(F.lit(0)))
        .select("order_id", "rdate", "d_score", "d_rated")
    )


def seller_events(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """All additive history events: ``seller_id, ts`` and the five sums.

    Each input is dealt by order once; an order's events are then made in place.
    """

    def event(ts: str, **sums: Column | int) -> Column:
        values = [(value if isinstance(value, Column) else F.lit(value)).cast("double").alias(name) for name, value in (dict.fromkeys(EVENT_SUMS, 0) | sums).items()]
        return F.struct(F.col(ts).alias("ts"), *values)

    late = F.when(F.to_date("delivered") > F.to_date("estimated"), 1).otherwise(0)
    bought = F.when(F.col("purchase").isNotNull(), event("purchase", e_orders=1))
    delivered = F.when(F.col("delivered").isNotNull() & F.col("estimated").isNotNull(), event("delivered", e_delivered=1, e_late=late))
    reviewed = event("rdate", e_score_sum=F.col("d_score"), e_rated=F.col("d_rated"))
    revisions = review_revisions(reviews).groupBy("order_id").agg(F.collect_list(reviewed).alias("reviewed"))
    known = seller_orders(orders, items).join(revisions, "order_id", "left")
    happened = F.concat(F.array(bought, delivered), F.coalesce("reviewed", F.array()))
    return known.select("seller_id", F.explode(happened).alias("event")).where(F.col("event").isNotNull()).select("seller_id", "event.*")


def seller_first_purchase(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (
        seller_orders(orders, items)
        .where(F.col("purchase").isNotNull())
        .groupBy("seller_id")
        .agg(F.min("purchase").alias("first_purchase"))
    )


def first_purchases(events: DataFrame) -> DataFrame:
    """:func:`seller_first_purchase` from events that :func:`seller_events` made."""
    return events.where(F.col("e_orders") > 0).groupBy("seller_id").agg(F.min("ts").alias("first_purchase"))


def with_history_columns(df: DataFrame) -> DataFrame:
    """Turn summed events into the four history columns."""
    return df.select(
        "*",
        F.coalesce(F.col("orders"), F.lit(0.0)).cast("bigint").alias("seller_order_volume"),
        F.when(F.col("rated") > 0, F.col("score_sum") / F.col("rated")).alias("seller_avg_rating"),
        F.when(F.col("delivered") > 0, F.col("late") / F.col("delivered")).alias("seller_late_delivery_rate"),
        F.when(
            F.col("first_purchase") < F.col("cutoff"),
            F.datediff(F.to_date("cutoff"), F.to_date("first_purchase")).cast("bigint"),
        ).alias("seller_tenure_days"),
    )


def asof_sums(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    sum_cols: tuple[str, ...],
    probe_key: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    few_keys: bool = True,
    first: str | None = None,
) -> DataFrame:
    """Per probe, the sums of ``sum_cols`` over events of the same ``key``
    strictly before the probe's ``cutoff``.

    ``events`` has ``key``, ``ts`` and the sum columns (doubles); ``probes``
    has ``probe_key``, ``key`` and ``cutoff``. Returns ``probe_key`` and the
    sums (null when nothing is earlier) for probes with a key and a cutoff.
    Where probes name most keys, ``few_keys=False`` saves looking for the
    events that matter; the sums are the same. With ``first``, one of the
    sums, ``first_ts`` is added: the time of the key's earliest event of all
    that adds to it.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    zero = F.lit(0.0)
    probe_type = probes.schema[probe_key].dataType
    bucket = F.floor(F.col("t_us") / F.lit(bucket_us))
    pr = probes.where(F.col(key).isNotNull() & F.col("cutoff").isNotNull()).select(
        F.col(key).alias("k"),
        _micros(F.col("cutoff")).alias("t_us"),
        F.col(probe_key).alias("probe"),
        *[zero.alias(c) for c in sum_cols],
    ).withColumn("bucket", bucket)
    ev = (
        events.where(F.col("ts").isNotNull())
        .select(
            F.col(key).alias("k"),
            _micros(F.col("ts")).alias("t_us"),
            F.lit(None).cast(probe_type).alias("probe"),
            *[F.col(c).cast("double").alias(c) for c in sum_cols],
        )
        .withColumn("bucket", bucket)
    )
    if few_keys:
        # Only keys that are probed matter, and of their events only those that
        # share a bucket with a probe need sorting; a batch of requests touches few.
        ev = ev.join(pr.select("k").distinct(), "k", "left_semi")
        near = ev.join(pr.select("k", "bucket").distinct(), ["k", "bucket"], "left_semi").unionByName(pr)
        all_rows = ev.unionByName(pr)
    else:
        # Both sums below read the same rows and columns, so one shuffle serves both.
        near = all_rows = ev.unionByName(pr).where(F.col("k").isNotNull() & F.col("bucket").isNotNull()).repartition("k", "bucket")

    # (1) + (2): sums of whole earlier buckets of the same key.
    last_probe = F.max(F.when(F.col("probe").isNotNull(), F.col("t_us")))
    firsts = [F.min(F.when(F.col(first) > 0, F.col("t_us"))).alias("first_us")] if first else []
    per_bucket = all_rows.groupBy("k", "bucket").agg(*[F.sum(c).alias(c) for c in sum_cols], last_probe.alias("last_probe"), *firsts)
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        per_bucket.select(
            "k",
            "bucket",
            "last_probe",
            *[F.sum(c).over(earlier).alias(f"pre_{c}") for c in sum_cols],
            *[F.min("first_us").over(Window.partitionBy("k")).alias("first_us") for _ in firsts],
        )
        .where(F.col("last_probe").isNotNull())
        .drop("last_probe")
    )

    # (3): events of the probe's own bucket strictly before its instant.
    within = Window.partitionBy("k", "bucket").orderBy("t_us").rangeBetween(Window.unboundedPreceding, -1)
    inside = near.select("k", "bucket", "probe", *[F.sum(c).over(within).alias(f"in_{c}") for c in sum_cols]).where(F.col("probe").isNotNull())
    return inside.join(prefix, ["k", "bucket"], "left").select(
        F.col("probe").alias(probe_key),
        *[(F.coalesce(F.col(f"pre_{c}"), zero) + F.coalesce(F.col(f"in_{c}"), zero)).alias(c) for c in sum_cols],
        *[F.timestamp_add("MICROSECOND", "first_us", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")).alias("first_ts") for _ in firsts],
    )


def with_history(rows: DataFrame, events: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rows`` (with ``key``, ``seller_id`` and ``cutoff``) and the seller's
    history strictly before each row's cutoff, as :func:`history_at` gives it.

    Rows are joined once, by ``key``; first purchases come with the sums.
    """
    valid_row = F.col("seller_id").isNotNull() & (F.col("seller_id") != "") & F.col("cutoff").isNotNull()
    probes = rows.select(key, "seller_id", "cutoff").where(valid_row)
    sums = asof_sums(events, probes, "seller_id", EVENT_SUMS, key, bucket_seconds, few_keys=False, first="e_orders")
    names = {c: c.removeprefix("e_") for c in EVENT_SUMS} | {"first_ts": "first_purchase"}
    return with_history_columns(rows.join(sums.withColumnsRenamed(names), key, "left")).drop(*names.values())


def history_at(
    events: DataFrame,
    first_purchase: DataFrame,
    probes: DataFrame,
    probe_key: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    few_keys: bool = True,
) -> DataFrame:
    """Seller history strictly before each probe's cutoff.

    ``probes`` has ``probe_key``, ``seller_id`` and ``cutoff``. Returns one
    row per probe with :data:`HISTORY_COLUMNS`; a probe with seller '' or
    null, or a null cutoff, gets volume 0 and nulls.
    """
    base = probes.select(probe_key, "seller_id", "cutoff")
    valid_probe = F.col("seller_id").isNotNull() & (F.col("seller_id") != "") & F.col("cutoff").isNotNull()
    sums = asof_sums(events, base.where(valid_probe), "seller_id", EVENT_SUMS, probe_key, bucket_seconds, few_keys).select(
        probe_key,
        F.col("e_orders").alias("orders"),
        F.col("e_score_sum").alias("score_sum"),
        F.col("e_rated").alias("rated"),
        F.col("e_late").alias("late"),
        F.col("e_delivered").alias("delivered"),
    )
    out = with_history_columns(base.join(first_purchase, "seller_id", "left").join(sums, probe_key, "left"))
    return out.select(
        probe_key,
        F.when(valid_probe, F.col("seller_order_volume")).otherwise(F.lit(0).cast("bigint")).alias("seller_order_volume"),
        *[F.when(valid_probe, F.col(c)).alias(c) for c in HISTORY_COLUMNS[1:]],
    )


def history_snapshot(events: DataFrame, first_purchase: DataFrame, sellers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """History of every seller in ``sellers`` (a ``seller_id`` column) as of
    one instant: a filter and one grouped aggregate, no window needed."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    sums = (
        events.where(F.col("ts") < cutoff)
        .groupBy("seller_id")
        .agg(
            F.sum("e_orders").alias("orders"),
            F.sum("e_score_sum").alias("score_sum"),
            F.sum("e_rated").alias("rated"),
            F.sum("e_late").alias("late"),
            F.sum("e_delivered").alias("delivered"),
        )
    )
    out = sellers.select("seller_id").join(sums, "seller_id", "left").join(first_purchase, "seller_id", "left")
    out = out.withColumn("cutoff", cutoff)
    return with_history_columns(out).select("seller_id", *HISTORY_COLUMNS)
