"""Monitoring and experiments around the model: feature drift, an A/B
readout, rolling retraining, per-segment models and seller/product vectors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.functions.bands import seller_segment
from revrisk.functions.times import day_diff
from revrisk.operators.indexing import dense_index
from revrisk.operators.ranking import rounded_score
from revrisk.plans.evaluation import metrics_summary
from revrisk.plans.features import NUMERIC_FEATURES, with_time_split
from revrisk.plans.modeling import build_modeling_table, modeling_inputs
from revrisk.plans.training import LOGISTIC, METRIC_NAMES, fit_model, log_run, score_rows, stored_features
from revrisk.session import path_exists, run_path
from revrisk.sources.sinks import stored_copy

PSI_FEATURES = ("order_value", "freight_value", "num_items", "payment_installments", "estimated_delivery_days")
PSI_FLOOR = 0.0001
PSI_QUANTILES = 10


def _long_values(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """``feature, value`` pairs (nulls kept) of the named columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    return rows.select(pairs.alias("p")).select("p.feature", "p.value")


def value_counts(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """``feature, value, c``: how often each value of each column occurs."""
    return _long_values(rows, names).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))


def decile_edges(counts: DataFrame, quantiles: int = PSI_QUANTILES) -> DataFrame:
    """``feature, edge``: for j = 1..quantiles-1, the smallest value v with at
    least j/quantiles of the counted non-null values at most v; repeated edges
    appear once.

    Exact: the cumulative count runs over each feature's distinct values,
    whose number is bounded by the value domain (cents, counts, days), not by
    the number of rows.
    """
    counts = counts.where(F.col("value").isNotNull())
    upto = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("feature", "value", F.sum("c").over(upto).alias("cum"), F.sum("c").over(Window.partitionBy("feature")).alias("n"))
    js = F.sequence(F.lit(1), F.lit(quantiles - 1))
    # For each j, the edge is the first value whose cumulative count reaches
    # j/quantiles of n, i.e. cum * quantiles >= j * n (integer arithmetic).
    reached = cum.select(
        "feature", "value", F.explode(F.filter(js, lambda j: F.col("cum") * quantiles >= j.cast("bigint") * F.col("n"))).alias("j")
    )
    return reached.groupBy("feature", "j").agg(F.min("value").alias("edge")).select("feature", "edge").distinct()


def population_stability(base: DataFrame, current: DataFrame, names: Sequence[str] = PSI_FEATURES) -> DataFrame:
    """PSI per feature between ``base`` and ``current`` rows over the base
    deciles, plus one bin for nulls; shares are floored at 0.0001."""
    spark = base.sparkSession
    base_counts = stored_copy(spark, value_counts(base, names), "base-values")
    current_counts = stored_copy(spark, value_counts(current, names), "current-values")
    edges = decile_edges(base_counts).groupBy("feature").agg(F.array_sort(F.collect_list("edge")).alias("edges"))

    def binned(counts: DataFrame, side: str) -> DataFrame:
        values = counts.join(edges, "feature", "left")
        over = F.size(F.filter(F.coalesce(F.col("edges"), F.array().cast("array<double>")), lambda e: F.col("value") > e))
        bin_id = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(over)
        return values.groupBy("feature", bin_id.alias("bin")).agg(F.sum("c").alias(side))

    totals_b = base_counts.groupBy("feature").agg(F.sum("c").alias("n_base"))
    totals_c = current_counts.groupBy("feature").agg(F.sum("c").alias("n_current"))
    bins = binned(base_counts, "b").join(binned(current_counts, "in_current"), ["feature", "bin"], "full")
    bins = bins.join(totals_b, "feature", "left").join(totals_c, "feature", "left")
    p = F.greatest(F.coalesce(F.col("b"), F.lit(0)) / F.col("n_base"), F.lit(PSI_FLOOR))
    q = F.greatest(F.coalesce(F.col("in_current"), F.lit(0)) / F.col("n_current"), F.lit(PSI_FLOOR))
    term = (q - p) * F.log(q / p)
    psi = bins.groupBy("feature").agg(F.sum(term).alias("psi"))
    names_df = spark.createDataFrame([(n,) for n in names], "feature string")
    return (
        names_df.join(totals_b, "feature", "left")
        .join(totals_c, "feature", "left")
        .join(psi, "feature", "left")
        .select(
            "feature",
            F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
            F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
            "psi",
        )
    )


def ab_arm(unit: F.Column) -> F.Column:
    """'treatment' when the first 8 hex digits of the unit's MD5 are odd."""
    head = F.conv(F.substring(F.md5(unit.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.when(unit.isNull(), F.lit(None)).when(head % 2 == 1, F.lit("treatment")).otherwise(F.lit("control"))


def ab_readout(modeling: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows per arm, low-review rates, their difference and a pooled z."""
    # One unit per customer id; the smallest id keeps the arm deterministic
    # should a customer id ever carry two person ids.
    units = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("customer_unique_id").alias("customer_unique_id"))
    )
    rows = modeling.join(units, "customer_id", "inner").where(F.col("customer_unique_id").isNotNull())
    arm = ab_arm(F.col("customer_unique_id"))
    agg = rows.select(arm.alias("arm"), F.col("target").cast("double").alias("y")).agg(
        F.count(F.when(F.col("arm") == "control", 1)).alias("n_control"),
        F.count(F.when(F.col("arm") == "treatment", 1)).alias("n_treatment"),
        F.sum(F.when(F.col("arm") == "control", F.col("y"))).alias("pos_control"),
        F.sum(F.when(F.col("arm") == "treatment", F.col("y"))).alias("pos_treatment"),
    )
    rate_c = F.try_divide("pos_control", "n_control")
    rate_t = F.try_divide("pos_treatment", "n_treatment")
    positives = F.coalesce("pos_control", F.lit(0.0)) + F.coalesce("pos_treatment", F.lit(0.0))
    pooled = F.try_divide(positives, F.col("n_control") + F.col("n_treatment"))
    root = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("n_treatment")) + F.try_divide(F.lit(1), F.col("n_control"))))
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    return agg.select(
        F.col("n_control").cast("bigint").alias("n_control"),
        F.col("n_treatment").cast("bigint").alias("n_treatment"),
        F.when(F.col("n_control") > 0, rate_c).alias("rate_control"),
        F.when(F.col("n_treatment") > 0, rate_t).alias("rate_treatment"),
        F.when(both, rate_t - rate_c).alias("diff"),
        F.when(both & (root > 0), (rate_t - rate_c) / root).alias("z"),
    )


FOLD_MONTHS = [dt.date(2018, m, 1) for m in range(1, 11)]
# Models fitted at the same time: while one waits for its last tasks or plans a
# step, the others use the free cores.
FITS_AT_ONCE = 3
FOLD_SCHEMA = "fold_month date, n_train bigint, n_eval bigint, roc_auc double, pr_auc double"


@dataclass
class Fold:
    """A month's orders and the model trained on all orders before it; none
    if these have no score or are all alike."""

    month: dt.date
    rows: DataFrame
    n_train: int
    model: PipelineModel | None

    def evaluation(self) -> DataFrame:
        return self.rows.where(F.col("split") == "eval")

    def metrics(self, model: PipelineModel | None) -> dict[str, float | None]:
        """The logged metrics of ``model`` on the month's orders."""
        if model is None:
            return dict.fromkeys(METRIC_NAMES)
        scored = score_rows(model, self.evaluation(), ("order_id", "target"))
        row = metrics_summary(scored.select("order_id", F.col("target").alias("label"), rounded_score(F.col("probability")).alias("score"))).first()
        return {name: row[name] for name in METRIC_NAMES}


def monthly_folds(features: DataFrame, months: Sequence[dt.date] = FOLD_MONTHS) -> Iterator[Fold]:
    """One fold per month with rows, in order: a fresh logistic model trained
    on rows purchased before the month (with a score).

    The folds are few and fixed (one per month) and do not depend on each
    other, so some are fitted while the caller works on an earlier one. Each
    consists of distributed fits and aggregates.
    """
    month = F.trunc(F.col("order_purchase_timestamp"), "month")
    present = {r["m"] for r in features.select(month.alias("m")).where(F.col("m").isin(list(months))).distinct().collect()}

    def fitted(m: dt.date) -> Fold:
        start = F.lit(m).cast("timestamp_ntz")
        rows = features.withColumn(
            "split",
            F.when(F.col("order_purchase_timestamp") < start, F.lit("train")).when(month == F.lit(m), F.lit("eval")),
        )
        train = rows.where((F.col("split") == "train") & F.col("review_score").isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("target").alias("kinds")).first()
        return Fold(m, rows, train["n"], fit_model(rows, LOGISTIC) if train["kinds"] > 1 else None)

    with ThreadPool(FITS_AT_ONCE) as pool:
        yield from pool.imap(inheritable_thread_target(features.sparkSession)(fitted), sorted(present))


def rolling_retrain(spark: SparkSession, features: DataFrame, months: Sequence[dt.date] = FOLD_MONTHS) -> DataFrame:
    """Size and metrics of every monthly fold."""
    results = []
    for fold in monthly_folds(features, months):
        metrics = fold.metrics(fold.model)
        results.append((fold.month, fold.n_train, fold.evaluation().count(), metrics["roc_auc"], metrics["pr_auc"]))
    return spark.createDataFrame(results, FOLD_SCHEMA)


PROMOTION_SCHEMA = "round_month date, n_eval bigint, champion_month date, champion_pr_auc double, challenger_pr_auc double, promoted boolean"


def promote(spark: SparkSession, root: str, version: str, model: PipelineModel) -> None:
    """Save ``model`` under the registry ``root`` and make it the champion.

    The model is complete before the one row that names it is added, so a
    reader always finds a whole champion, the old or the new one.
    """
    model.write().overwrite().save(f"{root}/models/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root}/champions")


def champion(spark: SparkSession, root: str) -> tuple[str, PipelineModel] | None:
    """The version promoted last and its model as saved."""
    if not path_exists(spark, f"{root}/champions"):
        return None
    version = spark.read.schema("version string").parquet(f"{root}/champions").agg(F.max("version")).first()[0]
    return version, PipelineModel.load(f"{root}/models/{version}")


def retrain_and_promote(spark: SparkSession, features: DataFrame, root: str, months: Sequence[dt.date] = FOLD_MONTHS) -> DataFrame:
    """Each month, train a challenger on all earlier orders and let it replace
    the champion if it ranks the month's orders better by average precision.

    ``root`` holds the registry: promoted models by month, the champion, and
    the log with every challenger's metrics. A tie, or a month on which either
    has no metric, keeps the champion.
    """
    rounds = []
    for fold in monthly_folds(features, months):
        current = champion(spark, root)
        metrics, held = fold.metrics(fold.model), fold.metrics(current and current[1])["pr_auc"]
        better = None not in (metrics["pr_auc"], held) and metrics["pr_auc"] > held
        promoted = fold.model is not None and (current is None or better)
        if fold.model is not None:
            log_run(spark, root, f"{fold.month}", LOGISTIC, metrics, notes=f"challenger promoted={promoted}")
        if promoted:
            promote(spark, root, f"{fold.month}", fold.model)
        rounds.append((fold.month, fold.evaluation().count(), current and dt.date.fromisoformat(current[0]), held, metrics["pr_auc"], promoted))
    return spark.createDataFrame(rounds, PROMOTION_SCHEMA)


DEFAULT_MIN_SEGMENT_ROWS = 200


def segment_models(features: DataFrame, min_rows: int = DEFAULT_MIN_SEGMENT_ROWS) -> DataFrame:
    """Probabilities from a per-segment logistic model where the segment has
    at least ``min_rows`` scored training rows, else from the global one.

    New sellers have no history, so their segment lacks some features
    altogether; its model takes the means of all training rows for them.
    """
    rows = features.withColumn("segment", seller_segment(F.col("seller_order_volume")))
    means = rows.where((F.col("split") == "train") & F.col("review_score").isNotNull()).select([F.avg(c).alias(c) for c in NUMERIC_FEATURES]).first().asDict()
    eligible = rows.where((F.col("split") == "train") & F.col("review_score").isNotNull()).groupBy("segment").count().collect()
    own = sorted(r["segment"] for r in eligible if r["segment"] is not None and r["count"] >= min_rows)
    global_scores = score_rows(fit_model(rows, LOGISTIC), rows, ("order_id", "segment"))
    parts = [global_scores.where(~F.coalesce(F.col("segment").isin(own), F.lit(False))).withColumn("used_model", F.lit("global"))]
    for segment in own:
        seg_rows = rows.where(F.col("segment") == segment)
        model = fit_model(seg_rows, LOGISTIC, means)
        parts.append(score_rows(model, seg_rows, ("order_id", "segment")).withColumn("used_model", F.lit("segment")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("order_id", "segment", "used_model", "probability")


EMBEDDING_RANK = 8
EMBEDDING_SEED = 42


def seller_product_vectors(spark: SparkSession, items: DataFrame, rank: int = EMBEDDING_RANK, seed: int = EMBEDDING_SEED) -> DataFrame:
    """Seller and product vectors factorising seller-product sales counts
    (implicit-feedback ALS). Returns ``entity_type, entity_id, n_sales,
    vector``; ids get dense integer indexes without a global sort."""
    sales = (
        items.dropDuplicates()
        .where(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("seller_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    seller_ids = dense_index(spark, sales, "seller_id", "s_idx")
    product_ids = dense_index(spark, sales, "product_id", "p_idx")
    ratings = sales.join(seller_ids, "seller_id").join(product_ids, "product_id")
    als = ALS(
        userCol="s_idx", itemCol="p_idx", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=10, regParam=0.05, seed=seed, coldStartStrategy="drop"
    )
    model = als.fit(ratings.select(F.col("s_idx").cast("int"), F.col("p_idx").cast("int"), F.col("n").cast("float")))
    n_seller = sales.groupBy("seller_id").agg(F.sum("n").alias("n_sales"))
    n_product = sales.groupBy("product_id").agg(F.sum("n").alias("n_sales"))
    vec = F.transform(F.col("features"), lambda x: x.cast("double"))
    sellers = model.userFactors.join(seller_ids, F.col("id") == F.col("s_idx")).join(n_seller, "seller_id").select(
        F.lit("seller").alias("entity_type"), F.col("seller_id").alias("entity_id"), "n_sales", vec.alias("vector")
    )
    products = model.itemFactors.join(product_ids, F.col("id") == F.col("p_idx")).join(n_product, "product_id").select(
        F.lit("product").alias("entity_type"), F.col("product_id").alias("entity_id"), "n_sales", vec.alias("vector")
    )
    return sellers.unionByName(products)


# Job entry points of the form (spark, data_dir) -> DataFrame.


def feature_drift_psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_time_split(build_modeling_table(modeling_inputs(spark, data_dir))).withColumn(
        "estimated_delivery_days", day_diff("order_estimated_delivery_date", "order_purchase_timestamp")
    )
    return population_stability(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))


def ab_readout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = modeling_inputs(spark, data_dir)
    return ab_readout(build_modeling_table(tables), tables["customers"])


def rolling_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_retrain(spark, stored_features(spark, modeling_inputs(spark, data_dir)))


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rounds from the first month on, in a registry of this run's own."""
    features = stored_features(spark, modeling_inputs(spark, data_dir))
    return retrain_and_promote(spark, features, run_path(spark, "monthly-retraining", data_dir))


def segment_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_models(stored_features(spark, modeling_inputs(spark, data_dir)))


def entity_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from revrisk.sources.tables import load_table

    return seller_product_vectors(spark, load_table(spark, data_dir, "order_items"))
