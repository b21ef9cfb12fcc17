"""Per-order reductions of the child tables: chosen review, primary payment
and item rollup.

Each "pick one row per key" is written as a grouped ``max``/``min`` over a
struct whose leading fields encode the ordering. Unlike a window, an
aggregate combines map-side, so an order (or any key) holding a large share
of rows never lands whole in one task, and exact repeated rows need no
separate de-duplication pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revrisk.functions.times import parse_time_text


def _null_last_asc(c: Column) -> list[Column]:
    """Struct fields that sort ``c`` ascending with nulls last under ``min``."""
    return [c.isNull(), c]


def latest_review(reviews: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Each order's chosen review: the latest parsed ``review_creation_date``,
    a null or unreadable date beating every dated row; ties to the larger
    ``review_id``, then to the lower score with null scores last.

    Returns ``order_id, review_id, review_score, review_creation_date`` and the
    columns ``also`` of the same row. An export without dates or ids counts as
    having nulls there.
    """
    reviews = reviews.withColumns({c: F.lit(None).cast("string") for c in ("review_id", "review_creation_date") if c not in reviews.columns})
    date = parse_time_text("review_creation_date")
    score = F.col("review_score")
    # max() order: undated first, then later date, larger id, lower score, nulls last.
    key = F.struct(
        date.isNull().alias("k_undated"),
        F.coalesce(date, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("k_date"),
        F.col("review_id").alias("k_id"),
        score.isNotNull().alias("k_scored"),
        F.coalesce(-score, F.lit(0).cast("bigint")).alias("k_neg_score"),
        score.alias("review_score"),
        date.alias("review_creation_date"),
        *also,
    )
    chosen = (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(key).alias("c"))
    )
    return chosen.select(
        "order_id",
        F.col("c.k_id").alias("review_id"),
        F.col("c.review_score").alias("review_score"),
        F.col("c.review_creation_date").alias("review_creation_date"),
        *[F.col(f"c.{c}").alias(c) for c in also],
    )


def primary_payment(payments: DataFrame) -> DataFrame:
    """Each order's payment row with the smallest ``payment_sequential``
    (nulls lose); ties by type, instalments, then value, ascending with nulls
    last. Returns the chosen row's own values."""
    key = F.struct(
        *[
            f.alias(f"k{i}")
            for i, f in enumerate(
                _null_last_asc(F.col("payment_sequential"))
                + _null_last_asc(F.col("payment_type"))
                + _null_last_asc(F.col("payment_installments"))
                + _null_last_asc(F.col("payment_value"))
            )
        ]
    )
    chosen = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(key).alias("c"))
    return chosen.select(
        "order_id",
        F.col("c.k1").alias("payment_sequential"),
        F.col("c.k3").alias("payment_type"),
        F.col("c.k5").alias("payment_installments"),
        F.col("c.k7").alias("payment_value"),
    )


def _cents(c: str) -> Column:
    return F.col(c).cast("decimal(20,2)")


def distinct_rows(rows: DataFrame, key: str, keep: Sequence[str] | None = None, read: Callable[[DataFrame], DataFrame] = lambda kept: kept) -> DataFrame:
    """``rows`` without exact repeats, dealt by ``key``: a join or grouping by
    that key can then use the same shuffle.

    With ``keep``, only those columns are shuffled and returned. Rows that
    differ in other columns still count apart, by a hash of the whole row.
    ``read`` turns kept columns into shorter ones before the shuffle.
    """
    if keep is None:
        return rows.repartition(key).dropDuplicates()
    whole = [F.col(f"`{c}`") for c in rows.columns]
    # A hash passes over nulls, so it also takes in where they are.
    told_apart = F.xxhash64(*whole, *[c.isNull() for c in whole]).alias("_row")
    kept = [F.col(f"`{c}`") for c in rows.columns if c in keep]
    return read(rows.select(*kept, told_apart)).repartition(key).dropDuplicates().drop("_row")


def _first_by_item(value: str) -> Column:
    """Non-null ``value`` of the line with the smallest ``order_item_id``
    among lines that have both."""
    v = F.col(value)
    item = F.col("order_item_id")
    return F.min(F.when(v.isNotNull() & item.isNotNull(), F.struct(item.alias("i"), v.alias("v"))))


def _first_priced() -> Column:
    """The line with the smallest ``order_item_id`` among lines with a product."""
    item = F.col("order_item_id")
    line = F.struct(item.alias("i"), F.col("product_id").alias("p"), F.col("price").alias("price"))
    return F.min(F.when(F.col("product_id").isNotNull() & item.isNotNull(), line))


def order_item_rollup(items: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per order of the item lines, exact repeated lines once.

    Money is summed in cents as decimals so the result does not depend on
    partitioning, then converted to double. Returns ``order_id, order_value,
    freight_value, num_items, product_id, seller_id`` and, if ``also`` names
    it, ``product_price`` as :func:`first_product_price` gives it.
    """
    # Exact repeated rows count once: de-duplicate on every column the export has.
    distinct = distinct_rows(items, "order_id", ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"))
    agg = distinct.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(_cents("price")).alias("order_value"),
        F.sum(_cents("freight_value")).alias("freight_value"),
        F.count("order_item_id").alias("num_items"),
        _first_by_item("product_id").alias("p"),
        _first_by_item("seller_id").alias("s"),
        _first_priced().alias("f"),
    )
    return agg.select(
        "order_id",
        F.coalesce(F.col("order_value").cast("double"), F.lit(0.0)).alias("order_value"),
        F.coalesce(F.col("freight_value").cast("double"), F.lit(0.0)).alias("freight_value"),
        F.col("num_items").cast("bigint").alias("num_items"),
        F.col("p.v").alias("product_id"),
        F.col("s.v").alias("seller_id"),
        *[F.col("f.price").alias(c) for c in also if c == "product_price"],
    )


def first_sellers(items: DataFrame) -> DataFrame:
    """Each order's first seller, for orders with item lines and a seller."""
    return (
        order_item_rollup(items)
        .select("order_id", "seller_id")
        .where(F.col("seller_id").isNotNull() & (F.col("seller_id") != ""))
    )


def first_product_price(items: DataFrame) -> DataFrame:
    """Price of the line that supplies the order's first product (the
    smallest ``order_item_id`` among lines with a product)."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(_first_priced().alias("c"))
        .select("order_id", F.col("c.price").alias("product_price"))
    )
