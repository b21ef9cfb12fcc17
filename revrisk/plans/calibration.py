"""Calibrated probabilities: a stated risk that matches the observed share.

The calibration is a stage appended to the saved model, so whoever loads the
calibrated model gets the same probabilities.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.plans.modeling import modeling_inputs
from revrisk.plans.training import best_model_path, model_inputs, probability_of_one, registry, stored_features

CALIBRATED = "calibrated"


def with_calibration(model: PipelineModel, validation: DataFrame) -> PipelineModel:
    """``model`` with a stage that maps its probability to ``calibrated``: the
    non-decreasing function closest to the targets of ``validation`` in least
    squares, straight between their probabilities and level outside them.

    Rows are first summed up per distinct probability, so that equal ones are
    one point and the fit sorts points, not rows. Without rows the model is
    returned as it is.
    """
    scored = probability_of_one(model.transform(model_inputs(validation)))
    points = scored.groupBy("probability").agg(F.avg(F.col("target").cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    # The stage reads the vector column that the model makes.
    points = points.withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), F.col("probability"))))
    if points.isEmpty():
        return model
    fit = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="share", weightCol="n", predictionCol=CALIBRATED).fit(points)
    return PipelineModel(stages=[*model.stages, fit])


def calibrated_probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Raw and calibrated probability of every row of ``features``."""
    scored = probability_of_one(model.transform(model_inputs(features)))
    calibrated = F.col(CALIBRATED) if CALIBRATED in scored.columns else F.col("probability")
    # A straight line between two shares can leave [0, 1] by a rounding error.
    return scored.select("order_id", "split", "target", F.col("probability").alias("raw_probability"), F.least(F.greatest(calibrated, F.lit(0.0)), F.lit(1.0)).alias("probability"))


# Job entry point of the form (spark, data_dir) -> DataFrame.


def calibrated_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the saved best model on the validation orders, save the
    result with it, and score validation and test orders as reloaded."""
    tables = modeling_inputs(spark, data_dir)
    features = stored_features(spark, tables)
    path = best_model_path(spark, tables, registry(spark, data_dir), features)
    model = with_calibration(PipelineModel.load(path), features.where(F.col("split") == "validation"))
    model.write().overwrite().save(f"{path}/calibrated")
    return calibrated_probabilities(PipelineModel.load(f"{path}/calibrated"), features.where(F.col("split").isin("validation", "test")))
