"""Entry points for the building blocks of the modeling table, each run on
its own raw table(s)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.operators.lookups import category_english, normalized_zips, zip_centroids
from revrisk.operators.rollups import latest_review, order_item_rollup, primary_payment
from revrisk.plans.modeling import parse_order_times
from revrisk.schema import ORDER_TIME_COLUMNS
from revrisk.sources.tables import load_table


def latest_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_review(load_table(spark, data_dir, "order_reviews"))


def primary_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_payment(load_table(spark, data_dir, "order_payments"))


def order_item_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_item_rollup(load_table(spark, data_dir, "order_items"))


def zip_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_centroids(load_table(spark, data_dir, "geolocation"))


def parse_order_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = load_table(spark, data_dir, "market_orders")
    return parse_order_times(orders).select("order_id", *ORDER_TIME_COLUMNS)


def normalize_zip_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = load_table(spark, data_dir, "customers").dropDuplicates(["customer_id", "customer_zip_code_prefix"])
    sellers = load_table(spark, data_dir, "sellers")
    return normalized_zips(customers, sellers).where(F.col("entity_id").isNotNull())


def category_english_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Without a translation table every category keeps its original name."""
    try:
        translation = load_table(spark, data_dir, "category_translation")
    except FileNotFoundError:
        translation = None
    return category_english(load_table(spark, data_dir, "products"), translation)
