"""Readouts for deciding what to do about low reviews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.functions.bands import seller_segment, value_bucket
from revrisk.functions.times import parse_time_text
from revrisk.operators.explain import drivers
from revrisk.operators.rollups import first_sellers, latest_review
from revrisk.plans.features import rows_with_history
from revrisk.plans.modeling import modeling_inputs
from revrisk.plans.training import best_model_path, load_explainer, model_inputs, registry, stored_features
from revrisk.sources.sinks import stored_copy
from revrisk.sources.tables import load_table

# A letter or digit with all letters, digits and combining marks after it.
REVIEW_WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
FOCUS_AREAS = ("customer_state", "product_category_english", "segment", "value_bucket")


def repurchase_after_review(orders: DataFrame, reviews: DataFrame, customers: DataFrame, window: dt.timedelta = dt.timedelta(days=180)) -> DataFrame:
    """How many people buy again within ``window`` of their first order, by
    how they reviewed it: low (2 stars or fewer), better, or none.

    A person is a ``customer_unique_id``. People whose first order is more
    recent than ``window`` before the last order of all are left out, since
    they have had less time to return. Repeated rows count once.
    """
    bought = orders.select("order_id", "customer_id", parse_time_text("order_purchase_timestamp").alias("bought")).where(F.col("bought").isNotNull()).distinct()
    people = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    of_person = bought.join(people, "customer_id")
    # Nobody's orders meet in one task: the first order and the next purchase are both minima.
    first = of_person.groupBy("customer_unique_id").agg(F.min(F.struct("bought", "order_id")).alias("first")).select("customer_unique_id", "first.*")
    again = (
        of_person.join(first.select("customer_unique_id", F.col("bought").alias("since"), F.col("order_id").alias("first_order")), "customer_unique_id")
        .where((F.col("order_id") != F.col("first_order")) & (F.col("bought") > F.col("since")) & (F.col("bought") <= F.col("since") + F.lit(window)))
        .select("customer_unique_id", F.lit(1).alias("returned"))
        .distinct()
    )
    latest = bought.agg((F.max("bought") - F.lit(window)).alias("enough_time"))
    score = F.col("review_score")
    review = F.when(score <= 2, F.lit("low")).when(score > 2, F.lit("better")).otherwise(F.lit("none"))
    counted = (
        first.join(latest, F.col("bought") <= F.col("enough_time"))  # latest is one row
        .join(again, "customer_unique_id", "left")
        .join(latest_review(reviews).select("order_id", "review_score"), "order_id", "left")
    )
    return (
        counted.groupBy(review.alias("first_review"))
        .agg(F.count(F.lit(1)).alias("n_customers"), F.count("returned").alias("n_returned"))
        .withColumn("return_rate", F.col("n_returned") / F.col("n_customers"))
    )


def seller_delay_causes(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Why each seller's orders arrive late: handed to the carrier after the
    dispatch limit, or in time and then carried slowly.

    An order belongs to its first seller; its limit is the latest of its item
    lines. Orders count once delivered, late by calendar day; the cause is
    unknown if the handover or the limit is. Repeated rows count once.
    """
    times = {"delivered": "order_delivered_customer_date", "estimated": "order_estimated_delivery_date", "handed_over": "order_delivered_carrier_date"}
    delivered = orders.select("order_id", *[parse_time_text(c).alias(name) for name, c in times.items()]).where(F.col("delivered").isNotNull() & F.col("estimated").isNotNull()).distinct()
    limits = items.groupBy("order_id").agg(F.max(parse_time_text("shipping_limit_date")).alias("dispatch_limit"))
    known = delivered.join(first_sellers(items), "order_id").join(limits, "order_id").join(latest_review(reviews), "order_id", "left")
    late = F.to_date("delivered") > F.to_date("estimated")
    late_dispatch = F.col("handed_over") > F.col("dispatch_limit")
    return known.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(late).alias("n_late"),
        F.count_if(late & late_dispatch).alias("n_late_dispatch"),
        F.count_if(late & ~late_dispatch).alias("n_late_carriage"),
        F.count_if(late & late_dispatch.isNull()).alias("n_unknown"),
        F.count_if(late & (F.col("review_score") <= 2)).alias("n_late_low"),
    )


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """Words and pairs of successive words in review comments, with how much
    likelier a review that holds them is low (2 stars or fewer).

    Each order's latest review counts, once per term, if it has a score. Case
    and whatever stands between words are ignored; accents are not. Title and
    message are separate texts. ``lift`` compares with the low share of all
    reviews that have a word; it is null if none of them is low.
    """
    texts = ("review_comment_title", "review_comment_message")
    chosen = latest_review(reviews, texts).where(F.col("review_score").isNotNull())
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(REVIEW_WORD), F.lit(0)) for c in texts]
    worded = chosen.select((F.col("review_score") <= 2).alias("low"), *[F.transform(words, F.lower).alias(c) for c, words in zip(texts, found, strict=True)])
    worded = stored_copy(reviews.sparkSession, worded.where(sum(F.size(c) for c in texts) > 0), "review-words")

    def pairs(words: str) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.transform(following, lambda word, i: F.concat_ws(" ", F.get(words, i), word))

    terms = F.array_distinct(F.concat(*texts, *map(pairs, texts)))
    counted = worded.select("low", F.explode(terms).alias("term")).groupBy("term").agg(F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_better"))
    usual = worded.agg(F.avg(F.col("low").cast("int")).alias("usual"))  # one row
    low_rate = F.col("n_low") / (F.col("n_low") + F.col("n_better"))
    return counted.join(F.broadcast(usual)).select("term", "n_low", "n_better", low_rate.alias("low_rate"), F.try_divide(low_rate, "usual").alias("lift"))


def focus_areas(orders: DataFrame, by: Sequence[str] = FOCUS_AREAS) -> DataFrame:
    """Low reviews against those expected at the overall rate, for each
    combination of values of each subset of the columns ``by``.

    ``grouped_by`` names the subset; its other columns are null. Orders are
    counted once per full combination, and subsets add up those counts. No
    orders give no rows.
    """
    counts = orders.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("low"))
    counts = stored_copy(orders.sparkSession, counts, "focus-area-counts")
    overall = counts.agg((F.sum("low") / F.sum("n")).alias("overall"))  # one row
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    summed = counts.cube(*by).agg(names.alias("grouped_by"), F.sum("n").alias("n_orders"), F.sum("low").cast("bigint").alias("n_low"))
    return summed.join(F.broadcast(overall)).select(
        "grouped_by", *by, "n_orders", "n_low", (F.col("n_low") / F.col("n_orders")).alias("low_rate"), (F.col("n_orders") * F.col("overall")).alias("expected_low")
    )


# Job entry points of the form (spark, data_dir) -> DataFrame.


def repurchase_after_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase_after_review(*[load_table(spark, data_dir, name) for name in ("market_orders", "order_reviews", "customers")])


def seller_delay_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_delay_causes(*[load_table(spark, data_dir, name) for name in ("market_orders", "order_items", "order_reviews")])


def review_complaint_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_complaint_terms(load_table(spark, data_dir, "order_reviews"))


def low_review_focus_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus areas by region, category, seller experience and order value."""
    orders = rows_with_history(spark, modeling_inputs(spark, data_dir), "customer_state", "product_category_english", "order_value", "target")
    bands = {"segment": seller_segment(F.col("seller_order_volume")), "value_bucket": value_bucket(F.col("order_value"))}
    return focus_areas(orders.withColumns(bands))


def low_review_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives the saved best model's predictions for the test orders."""
    tables = modeling_inputs(spark, data_dir)
    features = stored_features(spark, tables)
    path = best_model_path(spark, tables, registry(spark, data_dir), features)
    model = PipelineModel.load(path)
    test = features.where(F.col("split") == "test")
    return drivers(model.transform(model_inputs(test)), model.stages[-1], load_explainer(spark, path, model))
