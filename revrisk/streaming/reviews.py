"""Seller quality monitoring over a stream of reviews.

Each review row counts once, for its order's first seller, on its review
date. Exact repeated rows are dropped by a streaming deduplication on a
SHA-256 key of the whole row (state holds 64 hex characters per distinct
review, not the review text). The order to first-seller map is derived
from the static item lines once and written to the checkpoint folder; the
stream joins it per micro-batch. Counts per (seller, date) are a streaming
aggregate in complete mode, so a review counts however late it arrives; the
state is bounded by the number of seller-days, not by the review volume.
Each micro-batch replaces the output table with the current counts, and the
checkpoint makes a restart resume without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revrisk.functions.times import parse_time_text
from revrisk.operators.rollups import first_sellers
from revrisk.session import dataset_key, path_exists, stream_source, work_dir
from revrisk.sources.tables import load_table
from revrisk.sources.sinks import stored_copy

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.StringType()),
        T.StructField("review_answer_timestamp", T.StringType()),
    ]
)
MONITOR_SCHEMA = "seller_id string, review_date date, n_reviews bigint, n_low bigint, low_rate double"


def review_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path, options = stream_source(spark, source_path)
    reader = spark.readStream.schema(REVIEW_SCHEMA).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def seller_daily_counts(reviews: DataFrame, sellers_of_orders: DataFrame) -> DataFrame:
    """Daily review counts per seller; works on a stream or a table."""
    row_key = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in reviews.columns])), 256)
    distinct = reviews.withColumn("row_key", row_key).dropDuplicates(["row_key"])
    dated = distinct.withColumn("review_date", F.to_date(parse_time_text("review_creation_date"))).where(
        F.col("review_date").isNotNull()
    )
    joined = dated.join(sellers_of_orders, "order_id", "inner")
    counts = joined.groupBy("seller_id", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.when(F.col("review_score") <= 2, 1).otherwise(0)).cast("bigint").alias("n_low"),
        F.count("review_score").alias("n_scored"),
    )
    low_rate = F.when(F.col("n_scored") > 0, F.col("n_low") / F.col("n_scored"))
    return counts.select("seller_id", "review_date", "n_reviews", "n_low", low_rate.alias("low_rate"))


def start_review_monitor(
    spark: SparkSession,
    stream: DataFrame,
    items: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    sellers_of_orders = stored_copy(spark, first_sellers(items), "order-first-seller")
    counts = seller_daily_counts(stream, sellers_of_orders)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counts(spark: SparkSession, output_path: str) -> DataFrame:
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], MONITOR_SCHEMA)
    return spark.read.parquet(output_path)


# Job entry point of the form (spark, data_dir) -> DataFrame.


def stream_seller_review_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every review available under ``data_dir`` and stop; a later run
    resumes from the checkpoint."""
    base = work_dir(spark, f"streams/v1/{dataset_key(data_dir)}/review-monitor")
    items = load_table(spark, data_dir, "order_items")
    stream = review_stream(spark, f"{data_dir.rstrip('/')}/order_reviews.parquet")
    start_review_monitor(spark, stream, items, f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return read_counts(spark, f"{base}/counts")
