"""The training job: features, time split, a baseline and a boosted model,
metrics, an experiment log and the saved best model.

Everything a model sees is known before the order ships: order, seller
history as of the purchase, product and logistics features. The feature
stages (mean imputation, category indexing, one-hot encoding) are fitted on
training rows only, so validation and test labels never reach the fitted
state; the boosted trees also see validation rows, but only to decide when
to stop adding trees.

Runs live under a registry folder (``root``):

* ``models/<experiment_id>``: the fitted pipeline and its explainer data,
* ``experiment_log``: one appended row per run (validation metrics),
* ``run_test_metrics``: the same metrics on the test split, per run,
* ``best_model`` and ``best_model_summary``: the chosen run.

The feature table is written once to the checkpoint folder and read back, so
both fits start from stored rows instead of recomputing the joins and a lost
executor costs a re-read, not a rebuild.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, ImputerModel, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revrisk.functions.ids import ID_COLUMNS, with_full_ids, with_short_ids
from revrisk.operators.explain import Explainer, logistic_explainer, slot_names, tree_explainer
from revrisk.operators.ranking import rounded_score
from revrisk.plans.evaluation import metrics_summary
from revrisk.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, compact_inputs, feature_sources, feature_table, stored_seller_events
from revrisk.plans.modeling import modeling_inputs
from revrisk.session import dataset_key, path_exists, work_dir
from revrisk.sources.sinks import stored_copy

LOGISTIC = "logistic"
BOOSTED_TREES = "boosted_trees"
MODEL_KINDS = (LOGISTIC, BOOSTED_TREES)
SEED = 42
METRIC_NAMES = ("roc_auc", "pr_auc", "precision_at_10", "recall_at_10")
UNKNOWN = "unknown"
# Raised whenever model inputs or their preparation change, so a registry
# never hands a model to code that prepares its inputs differently.
FEATURE_SET_VERSION = 1

LOG_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType()),
        T.StructField("model", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in METRIC_NAMES],
        T.StructField("notes", T.StringType()),
    ]
)
TEST_METRICS_SCHEMA = T.StructType(
    [T.StructField("experiment_id", T.StringType()), *[T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("best_model", T.StringType()),
        T.StructField("test_metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("last_updated", T.TimestampType()),
    ]
)


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric features as doubles and categories with a missing value named
    ``unknown``; other columns pass through."""
    cast = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES}
    cats = {c: F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)) for c in CATEGORICAL_FEATURES}
    return features.withColumns({**cast, **cats})


def fit_imputer(train: DataFrame, fallback: Mapping[str, float | None]) -> ImputerModel:
    """Training means for missing numbers. A feature that no training row has
    takes its value from ``fallback``, or 0."""
    known = train.select([F.count(c).alias(c) for c in NUMERIC_FEATURES]).first()
    stand_in = tuple(None if known[c] else float(fallback.get(c) or 0.0) for c in NUMERIC_FEATURES)
    values = train.select(*NUMERIC_FEATURES)
    values = values.union(train.sparkSession.createDataFrame([stand_in], ", ".join(f"{c} double" for c in NUMERIC_FEATURES)))
    return Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=[f"{c}__imp" for c in NUMERIC_FEATURES], strategy="mean").fit(values)


def feature_stages(imputer: ImputerModel) -> list:
    """Mean imputation, category indexing with a slot for unseen values,
    one-hot encoding and assembly into ``features``. Slot names start with
    their source feature followed by ``__``."""
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}__ohe" for c in CATEGORICAL_FEATURES]
    return [
        imputer,
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=imputer.getOutputCols() + encoded, outputCol="features"),
    ]


def classifier(kind: str):
    if kind == LOGISTIC:
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.001, elasticNetParam=0.0)
    if kind == BOOSTED_TREES:
        return GBTClassifier(
            featuresCol="features",
            labelCol="label",
            maxDepth=4,
            maxIter=150,
            stepSize=0.1,
            subsamplingRate=1.0,
            validationIndicatorCol="is_validation",
            validationTol=0.001,
            seed=SEED,
        )
    raise ValueError(f"unknown model kind '{kind}'")


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("review_score").isNotNull()).withColumn("label", F.col("target").cast("double"))


def fit_model(features: DataFrame, kind: str, fallback: Mapping[str, float | None] = MappingProxyType({})) -> PipelineModel:
    """Fit the feature stages on the training rows, then the classifier: on
    training rows only, or for boosted trees on training plus validation rows
    with the latter used only for stopping. ``fallback`` has values for
    numeric features that no training row has."""
    rows = labelled(model_inputs(features))
    train = rows.where(F.col("split") == "train")
    prep = Pipeline(stages=feature_stages(fit_imputer(train, fallback))).fit(train)
    if kind == BOOSTED_TREES:
        fit_rows = rows.where(F.col("split").isin("train", "validation")).withColumn(
            "is_validation", F.col("split") == "validation"
        )
    else:
        fit_rows = train
    model = classifier(kind).fit(prep.transform(fit_rows))
    return PipelineModel(stages=[*prep.stages, model])


def probability_of_one(df: DataFrame) -> DataFrame:
    return df.withColumn("probability", vector_to_array(F.col("probability")).getItem(1))


def score_rows(model: PipelineModel, features: DataFrame, keep: tuple[str, ...] = ("order_id", "split")) -> DataFrame:
    """``keep`` columns and the probability of a low review for every row."""
    return probability_of_one(model.transform(model_inputs(features))).select(*keep, "probability")


def split_metrics(scored: DataFrame, split: str) -> dict[str, float | None]:
    """metrics_summary of all rows of one split, scored by probability.

    Reviews without a score count as not low, as in the modeling table.
    """
    rows = scored.where(F.col("split") == split).select(
        "order_id", F.col("target").cast("double").alias("label"), rounded_score(F.col("probability")).alias("score")
    )
    row = metrics_summary(rows).first()
    return {m: (None if row is None or row[m] is None else float(row[m])) for m in METRIC_NAMES}


@dataclass
class Run:
    experiment_id: str
    model: str
    model_path: str
    validation: dict
    test: dict


def new_experiment_id(kind: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{kind}-{uuid.uuid4().hex[:8]}"


def save_explainer_data(spark: SparkSession, model: PipelineModel, features: DataFrame, path: str) -> None:
    """Slot names and training slot means beside the saved model."""
    train = labelled(model_inputs(features)).where(F.col("split") == "train")
    assembled = PipelineModel(stages=model.stages[:-1]).transform(train)
    means = assembled.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"]
    row = [(slot_names(assembled), [float(v) for v in means.toArray()])]
    schema = "slots array<string>, slot_means array<double>"
    spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/explainer")


def load_explainer(spark: SparkSession, path: str, model: PipelineModel | None = None) -> Explainer:
    """Rebuild the explainer of the model saved at ``path``."""
    model = model or PipelineModel.load(path)
    info = spark.read.parquet(f"{path}/explainer").first()
    head = model.stages[-1]
    if hasattr(head, "coefficients"):
        return logistic_explainer(head, list(info["slots"]), list(info["slot_means"]))
    stage = len(model.stages) - 1
    stage_path = f"{path}/stages/{stage}_{head.uid}"
    return tree_explainer(spark, stage_path, list(head.treeWeights), list(info["slots"]))


def log_run(spark: SparkSession, root: str, experiment_id: str, kind: str, metrics: Mapping[str, float | None], notes: str = "") -> None:
    """Append one run to the experiment log."""
    row = [(experiment_id, kind, *[metrics[m] for m in METRIC_NAMES], notes)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/experiment_log")


def train_run(spark: SparkSession, features: DataFrame, kind: str, root: str, notes: str = "") -> Run:
    """Fit one model, save it, and append its validation metrics to the log
    and its test metrics to the per-run test table."""
    model = fit_model(features, kind)
    experiment_id = new_experiment_id(kind)
    path = f"{root}/models/{experiment_id}"
    model.write().overwrite().save(path)
    save_explainer_data(spark, model, features, path)
    scored = score_rows(model, features, ("order_id", "split", "target", "review_score")).cache()
    validation = split_metrics(scored, "validation")
    test = split_metrics(scored, "test")
    scored.unpersist()
    if kind == BOOSTED_TREES:
        notes = (notes + f" trees={model.stages[-1].getNumTrees}").strip()
    log_run(spark, root, experiment_id, kind, validation, notes)
    test_row = [(experiment_id, *[test[m] for m in METRIC_NAMES])]
    spark.createDataFrame(test_row, TEST_METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/run_test_metrics")
    return Run(experiment_id, kind, path, validation, test)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/experiment_log"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def select_best(spark: SparkSession, root: str) -> DataFrame:
    """One row naming the logged run with the best validation pr_auc (ties
    to the smaller experiment_id; a null pr_auc never wins), with its test
    metrics. Saves that run's model as ``best_model`` and writes the row as
    ``best_model_summary``."""
    log = read_log(spark, root)
    best = log.where(F.col("pr_auc").isNotNull()).orderBy(F.col("pr_auc").desc(), F.col("experiment_id").asc()).limit(1).collect()
    now = dt.datetime.now()
    if not best:
        summary = spark.createDataFrame([(None, {}, now)], SUMMARY_SCHEMA)
    else:
        experiment_id = best[0]["experiment_id"]
        tests = spark.read.schema(TEST_METRICS_SCHEMA).parquet(f"{root}/run_test_metrics")
        test = tests.where(F.col("experiment_id") == experiment_id).first()
        metrics = {m: float(test[m]) for m in METRIC_NAMES if test is not None and test[m] is not None}
        source = f"{root}/models/{experiment_id}"
        PipelineModel.load(source).write().overwrite().save(f"{root}/best_model")
        spark.read.parquet(f"{source}/explainer").coalesce(1).write.mode("overwrite").parquet(f"{root}/best_model/explainer")
        summary = spark.createDataFrame([(experiment_id, metrics, now)], SUMMARY_SCHEMA)
    summary.coalesce(1).write.mode("overwrite").parquet(f"{root}/best_model_summary")
    return spark.read.parquet(f"{root}/best_model_summary")


def stored_features(spark: SparkSession, tables: Mapping[str, DataFrame], events: DataFrame | None = None) -> DataFrame:
    """The feature table written once to the checkpoint folder and read back.

    Rows lie in a fixed order, since the row sample from which trees take
    their split points depends on it. Ids are most of what the build shuffles,
    so they are short until the last write. Callers that have the stored
    seller ``events`` pass them, to build them once.
    """
    short = compact_inputs(spark, tables)
    sources = stored_copy(spark, feature_sources(short), "feature-sources")
    events = stored_seller_events(spark, tables) if events is None else events
    ordered = feature_table(sources, short, events=with_short_ids(events)).repartition("order_id").sortWithinPartitions("order_id")
    return stored_copy(spark, with_full_ids(ordered), "feature-table")


def train_and_select(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, features: DataFrame | None = None) -> DataFrame:
    """Train one run of each kind on ``features``, by default made from
    ``tables``, and choose among all logged runs."""
    features = stored_features(spark, tables) if features is None else features
    for kind in MODEL_KINDS:
        train_run(spark, features, kind, root)
    return select_best(spark, root)


def best_model_path(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, features: DataFrame | None = None, events: DataFrame | None = None
) -> str:
    """The saved best model, training and selecting one first if none exists.
    Callers that have the stored ``features`` or seller ``events`` pass them,
    to build them once."""
    path = f"{root}/best_model"
    if not path_exists(spark, f"{path}/explainer"):
        if features is None and events is not None:
            features = stored_features(spark, tables, events)
        train_and_select(spark, tables, root, features)
    if not path_exists(spark, f"{path}/explainer"):
        raise RuntimeError("no run produced a validation pr_auc; nothing to select")
    return path


# Job entry points of the form (spark, data_dir) -> DataFrame.


def registry(spark: SparkSession, data_dir: str) -> str:
    """The run registry of one input folder, so models trained on different
    data never replace each other."""
    return work_dir(spark, f"training/v{FEATURE_SET_VERSION}/{dataset_key(data_dir)}")


def _fit_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    tables = modeling_inputs(spark, data_dir)
    features = stored_features(spark, tables)
    return score_rows(fit_model(features, kind), features)


def train_baseline_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(spark, data_dir, LOGISTIC)


def train_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_score(spark, data_dir, BOOSTED_TREES)


def experiment_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one run of each model kind, appending to the log; returns the log."""
    root = registry(spark, data_dir)
    features = stored_features(spark, modeling_inputs(spark, data_dir))
    for kind in MODEL_KINDS:
        train_run(spark, features, kind, root)
    return read_log(spark, root)


def best_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among the logged runs, training one run of each kind first when
    the log is empty."""
    root = registry(spark, data_dir)
    if read_log(spark, root).where(F.col("pr_auc").isNotNull()).isEmpty():
        return train_and_select(spark, modeling_inputs(spark, data_dir), root)
    return select_best(spark, root)


def train_and_select_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_select(spark, modeling_inputs(spark, data_dir), registry(spark, data_dir))
