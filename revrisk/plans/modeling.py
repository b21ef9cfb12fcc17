"""The main data job: one labelled row per reviewed order.

The order-keyed parts (chosen review, item rollup, primary payment) are all
grouped on ``order_id`` and join to the orders without further shuffles of
those sides. Dimension lookups (customers, sellers, products) are left joins
on ids that never match '' ; adaptive execution turns them into broadcast
joins when their measured size is small and splits hot seller or product keys
when it is not. Zip centroids are computed once, then joined for the customer
and the seller. There are never more of them than zip prefixes, so they are sent
to every task, and the orders, wide by then, are not shuffled for them.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.functions.times import parse_time_text
from revrisk.functions.zips import normalize_zip
from revrisk.operators.lookups import with_category_english, zip_centroids
from revrisk.operators.rollups import distinct_rows, latest_review, order_item_rollup, primary_payment
from revrisk.schema import MODELING_COLUMNS, MODELING_INPUTS, MODELING_TYPES, ORDER_TIME_COLUMNS
from revrisk.session import run_path
from revrisk.sources.sinks import save_table
from revrisk.sources.tables import load_tables

log = logging.getLogger(__name__)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)


def modeling_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The nine raw inputs of the build, each checked for existence and
    required columns before anything runs."""
    return load_tables(spark, data_dir, MODELING_INPUTS)


def orders_with_target(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed orders with their chosen review's score and ``target``
    (1 when the score is 2 or less, else 0; a null score gives 0). Times stay
    as text. Exact repeated orders count once, and reviews naming unknown
    orders are ignored."""
    return with_target(distinct_rows(orders, "order_id"), reviews)


def with_target(orders: DataFrame, reviews: DataFrame, also: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """:func:`orders_with_target` of distinct orders. ``also`` maps further
    columns of the chosen review to their names in the result."""
    chosen = latest_review(reviews).select("order_id", "review_score", *[F.col(c).alias(name) for c, name in also.items()])
    joined = orders.join(chosen, "order_id", "inner")
    target = F.when(F.col("review_score") <= 2, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return joined.select(*[F.col(f"`{c}`") for c in orders.columns], "review_score", target.alias("target"), *also.values())


def parse_order_times(df: DataFrame) -> DataFrame:
    """The five order time texts as ``timestamp_ntz``, unreadable values null."""
    present = [c for c in ORDER_TIME_COLUMNS if c in df.columns]
    return df.withColumns({c: parse_time_text(c) for c in present})


def _nonblank_key(df: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose key can match: '' and null match nothing."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def _with_columns_of(left: DataFrame, right: DataFrame, key: str, *wanted: str) -> DataFrame:
    """``left`` with those ``wanted`` columns of ``right`` that exist, joined
    by ``key``. Of two columns with the same name, the left one stays."""
    taken = {c.lower() for c in left.columns}
    new = [c for c in right.columns if c in wanted and c.lower() not in taken]
    return left.join(right.select(key, *new), key, "left") if new else left


# Lookups by an order's ids, with the columns each one adds.
LOOKUPS = {
    "customers": ("customer_id", ("customer_zip_code_prefix", "customer_city", "customer_state")),
    "products": ("product_id", ("product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")),
    "sellers": ("seller_id", ("seller_zip_code_prefix", "seller_city", "seller_state")),
}


def looked_up(df: DataFrame, tables: Mapping[str, DataFrame], name: str, only: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns of one of the :data:`LOOKUPS`, or those in ``only``."""
    key, columns = LOOKUPS[name]
    wanted = [c for c in columns if only is None or c in only]
    return _with_columns_of(df, _nonblank_key(distinct_rows(tables[name], key, (key, *wanted)), key), key, *wanted)


def with_order_details(
    orders: DataFrame, tables: Mapping[str, DataFrame], category_translation: bool = True, also: Sequence[str] = (), only: Sequence[str] | None = None
) -> DataFrame:
    """``orders`` (with parsed times, ``review_score`` and ``target``) with
    their items, payment, customer, seller, product and zip centroids.

    Columns that an export lacks are null; extra columns of the orders table
    come last, and one that is named like a detail takes its place. ``also``
    names further columns of :func:`order_item_rollup` to keep. With ``only``,
    other columns of customers, products and sellers are null.

    The largest lookups come first: once joined, their ids travel no further.
    """
    items = order_item_rollup(tables["order_items"], also)
    payments = primary_payment(tables["order_payments"])
    df = _with_columns_of(orders, items, "order_id", "order_value", "freight_value", "num_items", "product_id", "seller_id", *also)
    df = _with_columns_of(df, payments, "order_id", "payment_type", "payment_installments", "payment_value")
    defaults = {"order_value": 0, "freight_value": 0, "num_items": 0, "product_id": "", "seller_id": "", "payment_type": "unknown", "payment_installments": 0}
    df = df.withColumns({c: F.coalesce(F.col(c).try_cast(MODELING_TYPES[c]), F.lit(default).cast(MODELING_TYPES[c])) for c, default in defaults.items()})

    for name in LOOKUPS:
        df = looked_up(df, tables, name, only)
    df = df.withColumns({c: normalize_zip(c) for c in ("customer_zip_code_prefix", "seller_zip_code_prefix")})
    if "product_category_english" not in df.columns:
        df = with_category_english(df, tables.get("category_translation") if category_translation else None)

    centroids = zip_centroids(tables["geolocation"])
    for role in ("customer", "seller"):
        names = {"zip_prefix": f"{role}_zip_code_prefix", "lat": f"{role}_lat", "lng": f"{role}_lng"}
        df = _with_columns_of(df, F.broadcast(centroids.withColumnsRenamed(names)), *names.values())

    present = set(df.columns)
    out = [(F.col(name) if name in present else F.lit(None)).try_cast(dtype).alias(name) for name, dtype in MODELING_COLUMNS]
    extra = [F.col(f"`{c}`") for c in dict.fromkeys([*orders.columns, *also]) if c not in MODELING_TYPES]
    return df.select(*out, *extra)


def build_modeling_table(tables: Mapping[str, DataFrame], category_translation: bool = True) -> DataFrame:
    """Join the nine raw tables into one labelled row per reviewed order.

    Exact repeated rows count once, except geolocation points, which are all
    averaged. Returns the columns of :data:`revrisk.schema.MODELING_COLUMNS`
    and any extra ones of the orders.
    """
    reviewed = parse_order_times(orders_with_target(tables["market_orders"], tables["order_reviews"]))
    return with_order_details(reviewed, tables, category_translation)


def modeling_report(tables: Mapping[str, DataFrame], modeling: DataFrame) -> dict:
    """Raw row counts, build shape, target distribution and null counts."""
    from revrisk.plans.quality import build_shape, null_profile, raw_table_counts, target_distribution

    return {
        "raw_counts": {r["table_name"]: r["row_count"] for r in raw_table_counts(tables).collect()},
        "shape": build_shape(tables, modeling).first().asDict(),
        "target_distribution": {r["target"]: r["n"] for r in target_distribution(modeling).collect()},
        "null_counts": {r["column_name"]: r["null_count"] for r in null_profile(modeling).collect()},
    }


def run_modeling_build(spark: SparkSession, data_dir: str, save_path: str | None = None, validate: bool = True):
    """Read, build, optionally profile, and optionally save the modeling table.

    Returns the modeling DataFrame (re-read from the saved copy when saved, so
    later jobs do not recompute the joins) and the report (or None).
    """
    tables = modeling_inputs(spark, data_dir)
    modeling = build_modeling_table(tables)
    report = None
    if save_path is not None:
        save_table(modeling, save_path)
        from revrisk.sources.sinks import load_saved_table

        modeling = load_saved_table(spark, save_path)
    if validate:
        report = modeling_report(tables, modeling)
        for key, value in report.items():
            log.info("%s: %s", key, value)
    return modeling, report


# Job entry points of the form (spark, data_dir) -> DataFrame.


def modeling_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and profile the modeling table; the report is written as
    JSON beside it."""
    path = run_path(spark, "modeling-table", data_dir)
    modeling, report = run_modeling_build(spark, data_dir, f"{path}/table.parquet")
    rows = [(section, json.dumps(values, default=str)) for section, values in report.items()]
    spark.createDataFrame(rows, "section string, values string").coalesce(1).write.json(f"{path}/report")
    return modeling


def orders_with_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir, ("market_orders", "order_reviews"))
    return orders_with_target(tables["market_orders"], tables["order_reviews"])
