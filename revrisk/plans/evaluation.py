"""Evaluation of a scored set: ranking metrics, calibration, error analysis
and the business readouts.

A scored set has ``order_id``, ``label`` (0/1) and ``score`` in [0, 1]. The
jobs here score the modeling table with a transparent stand-in, the freight
share of the order total (rounded half-up to 6 decimals), so that every
metric has an exact expected value; the same functions evaluate model
probabilities in :mod:`revrisk.plans.training`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.functions.bands import seller_segment, value_bucket
from revrisk.operators.ranking import (
    SCORE_DECIMALS,
    best_threshold,
    calibration_bins,
    capture_by_decile,
    curve_metrics,
    ranking_report,
    top_k_metrics,
)
from revrisk.plans.features import rows_with_history
from revrisk.plans.modeling import build_modeling_table, modeling_inputs
from revrisk.sources.sinks import stored_copy

DEFAULT_COST = 1.0
DEFAULT_BENEFIT = 4.0


def freight_share_scored(modeling: DataFrame) -> DataFrame:
    """Rows with a positive order total, scored by the freight share.

    The ratio of the two cent amounts is computed in decimal and rounded
    half-up to 6 decimals, so the score does not depend on float rounding.
    """
    value = F.col("order_value").cast("decimal(14,2)")
    freight = F.col("freight_value").cast("decimal(14,2)")
    total = value + freight
    share = F.round(freight / total, SCORE_DECIMALS).cast("double")
    return modeling.where((F.col("order_value") + F.col("freight_value")) > 0).select(
        "*", F.col("target").alias("label"), share.alias("score")
    )


def metrics_summary(scored: DataFrame, fraction: float = 0.10) -> DataFrame:
    """One row: n, n_pos, roc_auc, pr_auc, precision and recall at the top
    ``fraction``, and the Brier score."""
    scored = stored_copy(scored.sparkSession, scored.select("score", "label", "order_id"), "scored-rows")
    report = ranking_report(scored, (), fraction, store=False)
    brier = scored.agg(F.avg(F.pow(F.col("score") - F.col("label").cast("double"), 2)).alias("brier"), F.lit(1).alias("_one"))
    return report.withColumn("_one", F.lit(1)).join(brier, "_one").select(
        "n",
        "n_pos",
        "roc_auc",
        "pr_auc",
        F.col("precision_at_k").alias("precision_at_10"),
        F.col("recall_at_k").alias("recall_at_10"),
        "brier",
    )


def errors_by(scored: DataFrame, by: Sequence[str], fraction: float = 0.10) -> DataFrame:
    """Ranking metrics computed separately within each group."""
    return ranking_report(scored, by, fraction).select(
        *by,
        "n",
        "n_pos",
        "pr_auc",
        "roc_auc",
        F.col("precision_at_k").alias("precision_at_10"),
        F.col("recall_at_k").alias("recall_at_10"),
    )


def intervention_capture(scored: DataFrame) -> DataFrame:
    """Share of 1-star and of low (1-2 star) reviews among each top tenth."""
    flags = scored.select(
        "order_id",
        "score",
        F.when(F.col("review_score") == 1, 1).otherwise(0).alias("capture_one_star"),
        F.col("label").alias("capture_low"),
    )
    return capture_by_decile(flags, ("capture_one_star", "capture_low"))


# Job entry points of the form (spark, data_dir) -> DataFrame.


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_share_scored(build_modeling_table(modeling_inputs(spark, data_dir)))


def pr_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_metrics(_scored(spark, data_dir)).select("n", "n_pos", "pr_auc")


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_metrics(_scored(spark, data_dir)).select("n", "n_pos", "roc_auc")


def precision_at_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_metrics(_scored(spark, data_dir)).select("k", "precision_at_k")


def recall_at_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_metrics(_scored(spark, data_dir)).select("k", "recall_at_k")


def calibration_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration_bins(_scored(spark, data_dir))


def metrics_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_summary(_scored(spark, data_dir))


def errors_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors_by(_scored(spark, data_dir), ["product_category_english"])


def errors_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors_by(_scored(spark, data_dir), ["customer_state"])


def errors_by_seller_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = freight_share_scored(rows_with_history(spark, modeling_inputs(spark, data_dir), "order_value", "freight_value", "target"))
    return errors_by(scored.withColumn("segment", seller_segment(F.col("seller_order_volume"))), ["segment"])


def errors_by_value_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir).withColumn("value_bucket", value_bucket(F.col("order_value")))
    return errors_by(scored, ["value_bucket"])


def intervention_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervention_capture(_scored(spark, data_dir))


def cost_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_threshold(_scored(spark, data_dir), DEFAULT_COST, DEFAULT_BENEFIT)
