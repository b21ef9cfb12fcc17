"""Exploratory statistics over the modeling table.

All are grouped aggregates with map-side combining; the only window (month
over month change) runs over the small per-category monthly table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.functions.times import day_diff
from revrisk.plans.modeling import build_modeling_table, modeling_inputs

# Relative rank error of the approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def with_delivery_delay(modeling: DataFrame) -> DataFrame:
    return modeling.withColumn(
        "delivery_delay_days", day_diff("order_delivered_customer_date", "order_estimated_delivery_date")
    )


def low_review_rate(modeling: DataFrame) -> DataFrame:
    return modeling.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum("target"), F.lit(0)).cast("bigint").alias("n_low"),
    ).select("n", "n_low", F.try_divide(F.col("n_low").cast("double"), F.col("n")).alias("rate"))


def delay_rating_corr(modeling: DataFrame) -> DataFrame:
    """Pearson correlation of delivery delay and score, from centred sums so
    a constant column gives null instead of an error."""
    df = with_delivery_delay(modeling).select(
        F.col("delivery_delay_days").cast("double").alias("x"), F.col("review_score").cast("double").alias("y")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / denom)
    corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
    return stats.select("n", corr.alias("corr"))


def seller_rating_variance(modeling: DataFrame) -> DataFrame:
    score = F.col("review_score").cast("double")
    return (
        modeling.where(F.col("seller_id") != F.lit(""))
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_orders"),
            F.count("review_score").cast("bigint").alias("n_scored"),
            F.avg(score).alias("mean_score"),
            F.var_samp(score).alias("var_score"),
        )
        .withColumn("var_score", F.when(F.col("n_scored") >= 2, F.col("var_score")))
    )


def category_rating_trend(modeling: DataFrame) -> DataFrame:
    monthly = (
        modeling.where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
        .groupBy("product_category_english", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(F.col("review_score").cast("double")).alias("mean_score"),
            (F.sum("target") / F.count(F.lit(1))).cast("double").alias("low_rate"),
        )
    )
    w = Window.partitionBy("product_category_english").orderBy("month")
    return (
        monthly.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_mean", F.lag("mean_score").over(w))
        .withColumn("mean_score_change", F.col("mean_score") - F.col("prev_mean"))
        .drop("prev_mean")
    )


def region_patterns(modeling: DataFrame) -> DataFrame:
    delay = F.col("delivery_delay_days")
    return (
        with_delivery_delay(modeling)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_orders"),
            F.avg(F.col("review_score").cast("double")).alias("mean_score"),
            (F.sum("target") / F.count(F.lit(1))).cast("double").alias("low_rate"),
            F.avg(delay.cast("double")).alias("mean_delay_days"),
            F.try_divide(F.count_if(delay > 0).cast("double"), F.count(delay)).alias("late_share"),
        )
    )


def delay_quantiles_by_state(modeling: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of delivery delay per state.

    ``percentile_approx`` keeps a mergeable sketch per group, so a state with
    most of the orders is summarised map-side rather than sorted in one task.
    """
    return (
        with_delivery_delay(modeling)
        .where(F.col("delivery_delay_days").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx("delivery_delay_days", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("customer_state", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


def _on_modeling(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(build_modeling_table(modeling_inputs(spark, data_dir)))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Run :func:`{fn.__name__}` over the modeling table built from ``data_dir``."
    return job


low_review_rate_job = _on_modeling(low_review_rate)
delay_rating_corr_job = _on_modeling(delay_rating_corr)
seller_rating_variance_job = _on_modeling(seller_rating_variance)
category_rating_trend_job = _on_modeling(category_rating_trend)
region_patterns_job = _on_modeling(region_patterns)
delay_quantiles_by_state_job = _on_modeling(delay_quantiles_by_state)
