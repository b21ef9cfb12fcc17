"""Whom to contact first: orders still under way, ranked by their risk."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.functions.bands import VALIDATION_END, risk_level
from revrisk.functions.ids import with_full_ids, with_short_ids
from revrisk.functions.times import parse_time_text
from revrisk.operators.indexing import ranked
from revrisk.operators.rollups import distinct_rows
from revrisk.plans.features import compact_inputs, model_features, stored_seller_events
from revrisk.plans.modeling import modeling_inputs, parse_order_times, with_order_details
from revrisk.plans.training import best_model_path, model_inputs, probability_of_one, registry
from revrisk.session import run_path
from revrisk.sources.sinks import stored_copy

NOT_UNDER_WAY = ("canceled", "unavailable")


def open_orders(orders: DataFrame, reviews: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders bought before ``as_of`` that were neither cancelled, delivered
    nor reviewed by then. Unreadable delivery and review times count as not
    yet; orders without a readable purchase time are left out."""
    now = F.lit(as_of).cast("timestamp_ntz")
    reviewed = reviews.where(parse_time_text("review_creation_date") < now).select("order_id").distinct()
    delivered = F.coalesce(F.col("order_delivered_customer_date") < now, F.lit(False))
    under_way = ~F.coalesce(F.col("order_status").isin(*NOT_UNDER_WAY), F.lit(False))
    rows = parse_order_times(distinct_rows(orders, "order_id"))
    return rows.where((F.col("order_purchase_timestamp") < now) & ~delivered & under_way).join(reviewed, "order_id", "left_anti")


def risk_queue(tables: Mapping[str, DataFrame], model: PipelineModel, as_of: dt.datetime = VALIDATION_END, events: DataFrame | None = None) -> DataFrame:
    """Every open order with its predicted risk and its ``priority`` from 1,
    by falling risk and then by order id. Orders lacking items or payment are
    scored like any other, and seller history ends at each order's purchase. It
    comes from the stored ``events`` or, without them, from ``tables``."""
    spark = tables["market_orders"].sparkSession
    events = stored_seller_events(spark, tables) if events is None else events
    tables = compact_inputs(spark, tables)
    waiting = open_orders(tables["market_orders"], tables["order_reviews"], as_of)
    unlabelled = waiting.withColumns({"review_score": F.lit(None).cast("bigint"), "target": F.lit(None).cast("int")})
    detailed = stored_copy(spark, with_order_details(unlabelled, tables), "open-orders")
    features = model_features(detailed, tables, with_short_ids(events)).join(detailed.select("order_id", "customer_id"), "order_id")
    scored = probability_of_one(model.transform(model_inputs(features))).select("order_id", "customer_id", "seller_id", F.col("probability").alias("risk_probability"))
    return ranked(with_full_ids(scored).withColumn("risk_level", risk_level(F.col("risk_probability"))), "priority", F.desc("risk_probability"), "order_id")


# Job entry point of the form (spark, data_dir) -> DataFrame.


def open_order_risk_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the orders open at the start of the test months by the saved best
    model and write the queue to the run's folder."""
    tables = modeling_inputs(spark, data_dir)
    events = stored_seller_events(spark, tables)
    model = PipelineModel.load(best_model_path(spark, tables, registry(spark, data_dir), events=events))
    path = run_path(spark, "risk-queue", data_dir)
    risk_queue(tables, model, events=events).write.parquet(path)
    return spark.read.parquet(path)
