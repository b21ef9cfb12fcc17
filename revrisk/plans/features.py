"""Order-level features, all computable before the order ships.

Seller history and the category target encoding use only facts strictly
before each order's cutoff (its purchase time), through the bucketed as-of
sums of :mod:`revrisk.operators.asof`. Delivery delay is post-delivery only
and never enters the model features.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.functions.bands import TRAIN_END, time_split
from revrisk.functions.geo import haversine_km
from revrisk.functions.ids import with_full_ids, with_short_ids
from revrisk.functions.times import day_diff
from revrisk.operators.asof import DEFAULT_BUCKET_SECONDS, HISTORY_COLUMNS, asof_sums, seller_events, with_history
from revrisk.operators.lookups import zip_centroids
from revrisk.operators.rollups import distinct_rows, first_product_price, latest_review
from revrisk.plans.modeling import build_modeling_table, looked_up, modeling_inputs, parse_order_times, with_order_details, with_target
from revrisk.sources.sinks import stored_copy

DEFAULT_SMOOTHING = 20.0

# Columns known only after delivery or review; never model inputs.
POST_PREDICTION_COLUMNS = (
    "review_score",
    "target",
    "order_status",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "delivery_delay_days",
    "order_approved_at",
)


def order_features(modeling: DataFrame) -> DataFrame:
    return modeling.select("order_id", "order_value", "freight_value", "num_items", "payment_type", "payment_installments")


def estimated_delivery_days(modeling: DataFrame) -> DataFrame:
    return modeling.select(
        "order_id", day_diff("order_estimated_delivery_date", "order_purchase_timestamp").alias("estimated_delivery_days")
    )


def delivery_delay_days(modeling: DataFrame) -> DataFrame:
    return modeling.select(
        "order_id", day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_delay_days")
    )


def seller_customer_distance(modeling: DataFrame) -> DataFrame:
    return modeling.select(
        "order_id",
        haversine_km(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")).alias("distance_km"),
    )


# Date of the chosen review, in the rows of feature_sources.
REVIEWED_AT = "chosen_review_date"

# What features are made of, besides the price and the review date.
SOURCE_COLUMNS = (
    "order_id",
    "seller_id",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_value",
    "freight_value",
    "num_items",
    "payment_type",
    "payment_installments",
    "product_weight_g",
    "product_category_english",
    "customer_state",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "review_score",
    "target",
)
LOOKUP_COLUMNS = ("customer_zip_code_prefix", "customer_state", "product_category_name", "product_weight_g", "seller_zip_code_prefix")


def compact_inputs(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` with less to shuffle: short ids, and of all geolocation points
    one per zip, their mean. That table is small enough to be sent to every task."""
    names = {"zip_prefix": "geolocation_zip_code_prefix", "lat": "geolocation_lat", "lng": "geolocation_lng"}
    centroids = stored_copy(spark, zip_centroids(tables["geolocation"]).withColumnsRenamed(names), "zip-centroids")
    return {name: with_short_ids(table) for name, table in tables.items()} | {"geolocation": centroids}


def feature_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The modeling table with only the columns that :func:`feature_table`
    reads, plus the first product's price and the chosen review's date.

    Both are taken where items and reviews are grouped anyway, so the feature
    table need not shuffle these inputs again. There are about as many
    customers as orders, so they are looked up while an order has few columns.
    """
    left_out = {*POST_PREDICTION_COLUMNS, REVIEWED_AT, "product_price"}
    orders = tables["market_orders"]
    orders = distinct_rows(orders, "customer_id", [c for c in orders.columns if c not in left_out], parse_order_times)
    reviewed = with_target(looked_up(orders, tables, "customers", LOOKUP_COLUMNS), tables["order_reviews"], {"review_creation_date": REVIEWED_AT})
    detailed = with_order_details(reviewed, tables, also=("product_price",), only=LOOKUP_COLUMNS)
    return detailed.select(*SOURCE_COLUMNS, "product_price", REVIEWED_AT)


def with_time_split(modeling: DataFrame) -> DataFrame:
    return modeling.withColumn("split", time_split(F.col("order_purchase_timestamp")))


def product_features(modeling: DataFrame, items: DataFrame) -> DataFrame:
    prices = first_product_price(items)
    return modeling.select(
        "order_id",
        F.col("product_category_english").alias("product_category"),
        "product_weight_g",
    ).join(prices, "order_id", "left")


def stored_seller_events(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """History events of every seller, written once and read back, since all
    that needs seller history reads them, in several branches."""
    orders, items, reviews = (with_short_ids(tables[name]) for name in ("market_orders", "order_items", "order_reviews"))
    return stored_copy(spark, with_full_ids(seller_events(orders, items, reviews)), "seller-events")


def with_seller_history(
    rows: DataFrame, tables: Mapping[str, DataFrame], bucket_seconds: int = DEFAULT_BUCKET_SECONDS, events: DataFrame | None = None
) -> DataFrame:
    """``rows`` of the modeling table, or some of its columns, with the four
    seller-history features as of each row's purchase time, from the sellers'
    ``events`` or, without them, from ``tables``."""
    events = stored_seller_events(rows.sparkSession, tables) if events is None else events
    return with_history(rows.withColumn("cutoff", F.col("order_purchase_timestamp")), events, "order_id", bucket_seconds).drop("cutoff")


def rows_with_history(spark: SparkSession, tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """``columns`` of the modeling table with the seller history of its rows.

    The rows are written with these columns only and then read from there, so
    that the build runs once and carries nothing else through its shuffles.
    """
    rows = build_modeling_table(tables).select(*dict.fromkeys(["order_id", "seller_id", "order_purchase_timestamp", *columns]))
    return with_seller_history(stored_copy(spark, rows, "history-rows"), tables)


def fit_category_index(train: DataFrame, column: str = "product_category_english", output: str = "category_index") -> StringIndexerModel:
    """Categories indexed by training frequency, ties by value; an unseen
    value gets index K (the number of training categories)."""
    indexer = StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(train)


def category_label_index(modeling: DataFrame) -> DataFrame:
    split = with_time_split(modeling)
    model = fit_category_index(split.where(F.col("split") == "train"))
    return model.transform(split).select(
        "order_id", "product_category_english", F.col("category_index").cast("bigint").alias("category_index")
    )


def one_hot_encode(modeling: DataFrame) -> DataFrame:
    split = with_time_split(modeling)
    model = fit_category_index(split.where(F.col("split") == "train"))
    k = len(model.labels)
    idx = F.col("category_index").cast("bigint")
    vector = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(k).cast("bigint")), lambda i: F.when(i == idx, 1.0).otherwise(0.0))
    return model.transform(split).select("order_id", idx.alias("category_index"), vector.alias("category_vector"))


def sums_before(events: DataFrame, cutoffs: DataFrame, bucket_seconds: int) -> DataFrame:
    """``cutoff, n_all, pos_all``: sums of ``n`` and ``pos`` over all events
    strictly before each distinct cutoff.

    Whole earlier days come from a running sum with one row per day; the
    cutoff's own day is summed by time, each day on its own.
    """
    dated = events.withColumn("day", F.to_date("ts"))
    asked = cutoffs.select("cutoff").where(F.col("cutoff").isNotNull()).distinct().withColumn("day", F.to_date("cutoff"))
    same_day = asof_sums(dated, asked, "day", ("n", "pos"), "cutoff", bucket_seconds, few_keys=False)
    zero = F.lit(0.0)
    days = dated.where(F.col("day").isNotNull()).select("day", "n", "pos").union(asked.select("day", zero, zero))
    days = days.groupBy("day").agg(F.sum("n").alias("day_n"), F.sum("pos").alias("day_pos"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("day", *[F.coalesce(F.sum(f"day_{c}").over(earlier), zero).alias(f"before_{c}") for c in ("n", "pos")])
    return asked.join(before, "day").join(same_day, "cutoff", "left").select(
        "cutoff", *[(F.col(f"before_{c}") + F.coalesce(c, zero)).alias(f"{c}_all") for c in ("n", "pos")]
    )


def category_target_encoding(
    modeling: DataFrame,
    reviews: DataFrame,
    m: float = DEFAULT_SMOOTHING,
    train_end: dt.datetime = TRAIN_END,
    bucket_seconds: int = 3600,
    prior_bucket_seconds: int = 60,
) -> DataFrame:
    """Smoothed low-review rate of the row's category from training rows
    whose chosen review was written strictly before the row's cutoff (the
    earlier of its purchase time and the end of training)."""
    if m <= 0:
        raise ValueError("smoothing m must be above 0")
    split = with_time_split(modeling)
    if REVIEWED_AT not in modeling.columns:
        split = split.join(latest_review(reviews).select("order_id", F.col("review_creation_date").alias(REVIEWED_AT)), "order_id", "left")
    category = "product_category_english"
    # All sums below read these totals. Reviews are dated by day, so there are few of them.
    scored = split.where((F.col("split") == "train") & F.col("review_score").isNotNull() & F.col(REVIEWED_AT).isNotNull())
    totals = F.sum(F.col("target").cast("double")).alias("pos"), F.count(F.lit(1)).cast("double").alias("n")
    counted = stored_copy(modeling.sparkSession, scored.groupBy(category, F.col(REVIEWED_AT).alias("ts")).agg(*totals), "reviews-by-category")
    end = F.lit(train_end).cast("timestamp_ntz")
    cutoff = F.when(F.col("order_purchase_timestamp") < end, F.col("order_purchase_timestamp")).when(
        F.col("order_purchase_timestamp").isNotNull(), end
    )
    probes = split.select("order_id", category, cutoff.alias("cutoff"))
    # Sums depend on category and cutoff only, and all later orders share the end of training.
    asked = probes.where(F.col("cutoff").isNotNull()).select(category, "cutoff").distinct()
    named = asked.withColumn("asked", F.struct(category, "cutoff"))
    per_category = asof_sums(counted, named, category, ("n", "pos"), "asked", bucket_seconds, few_keys=False).select("asked.*", "n", "pos")
    overall = sums_before(counted, asked, prior_bucket_seconds)
    sums = asked.join(per_category, [category, "cutoff"], "left").join(overall, "cutoff", "left").withColumnsRenamed({category: "of", "cutoff": "at"})
    out = probes.join(sums, F.col(category).eqNullSafe(F.col("of")) & (F.col("cutoff") == F.col("at")), "left")
    prior = F.col("pos_all") / F.col("n_all")
    n_c = F.coalesce(F.col("n"), F.lit(0.0))
    pos_c = F.coalesce(F.col("pos"), F.lit(0.0))
    enc = F.when(F.col("n_all") > 0, (pos_c + F.lit(float(m)) * prior) / (n_c + F.lit(float(m))))
    return out.select("order_id", "product_category_english", enc.alias("target_encoding"))


# Model inputs. Requests carry the first group and the seller history; the
# rest are imputed from training means when a request lacks them.
NUMERIC_FEATURES = (
    "order_value",
    "freight_value",
    "num_items",
    "payment_installments",
    "product_weight_g",
    "product_price",
    "estimated_delivery_days",
    "distance_km",
    *HISTORY_COLUMNS,
)
CATEGORICAL_FEATURES = ("payment_type", "product_category", "customer_state")


def model_features(modeling: DataFrame, tables: Mapping[str, DataFrame], events: DataFrame | None = None) -> DataFrame:
    """The features that models read: order, seller history, product and
    logistics, plus the split, label and score. ``events`` as in
    :func:`with_seller_history`."""
    base = with_time_split(modeling).select(
        "order_id",
        "split",
        "target",
        "review_score",
        "order_purchase_timestamp",
        "seller_id",
        "order_value",
        "freight_value",
        "num_items",
        "payment_type",
        "payment_installments",
        "product_weight_g",
        F.col("product_category_english").alias("product_category"),
        "customer_state",
        day_diff("order_estimated_delivery_date", "order_purchase_timestamp").alias("estimated_delivery_days"),
        haversine_km(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")).alias("distance_km"),
        *[c for c in modeling.columns if c == "product_price"],
    )
    if "product_price" not in base.columns:
        base = base.join(first_product_price(tables["order_items"]), "order_id", "left")
    return with_seller_history(base, tables, events=events)


def feature_table(modeling: DataFrame, tables: Mapping[str, DataFrame], m: float = DEFAULT_SMOOTHING, events: DataFrame | None = None) -> DataFrame:
    """One model-ready row per order: order, seller-history, product,
    logistics and encoded features, plus the split, label and score used
    for training and evaluation. Post-prediction columns are not carried."""
    encoding = category_target_encoding(modeling, tables["order_reviews"], m).select(
        "order_id", F.col("target_encoding").alias("category_target_encoding")
    )
    out = model_features(modeling, tables, events).join(encoding, "order_id", "left")
    leaked = set(out.columns) & (set(POST_PREDICTION_COLUMNS) - {"review_score", "target"})
    if leaked:
        raise ValueError(f"post-prediction columns in the feature table: {sorted(leaked)}")
    return out


# Job entry points of the form (spark, data_dir) -> DataFrame.


def _modeling(spark: SparkSession, data_dir: str, store: bool = False):
    """The inputs and the modeling table; stored once when the job reads it
    from several branches."""
    tables = modeling_inputs(spark, data_dir)
    modeling = build_modeling_table(tables)
    return tables, stored_copy(spark, modeling, "modeling-table") if store else modeling


def order_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_features(_modeling(spark, data_dir)[1])


def estimated_delivery_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimated_delivery_days(_modeling(spark, data_dir)[1])


def delivery_delay_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_delay_days(_modeling(spark, data_dir)[1])


def seller_customer_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_customer_distance(_modeling(spark, data_dir)[1])


def time_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time_split(_modeling(spark, data_dir)[1]).select("order_id", "split")


def product_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, modeling = _modeling(spark, data_dir)
    return product_features(modeling, tables["order_items"])


def _history_column(column: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return rows_with_history(spark, modeling_inputs(spark, data_dir)).select("order_id", column)

    job.__name__ = f"{column}_job"
    job.__doc__ = f"``{column}`` of every modeling row, as of its purchase time."
    return job


seller_order_volume_job = _history_column("seller_order_volume")
seller_avg_rating_job = _history_column("seller_avg_rating")
seller_late_delivery_rate_job = _history_column("seller_late_delivery_rate")
seller_tenure_days_job = _history_column("seller_tenure_days")


def category_label_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_label_index(_modeling(spark, data_dir)[1])


def one_hot_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_encode(_modeling(spark, data_dir)[1])


def category_target_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, modeling = _modeling(spark, data_dir, store=True)
    return category_target_encoding(modeling, tables["order_reviews"])


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = modeling_inputs(spark, data_dir)
    return feature_table(stored_copy(spark, feature_sources(tables), "feature-sources"), tables)
