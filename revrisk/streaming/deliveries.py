"""Alerts for orders that pass their estimated delivery date undelivered.

Orders arrive as a stream of purchase and delivery events. Each order has a
deadline, the midnight that ends its estimated day: the alert is raised when
any event reaches the deadline, not when the late delivery arrives at last. A
delivery in time clears the order.

Open orders are a table, kept with the checkpoint: each micro-batch joins its
events to the orders that the one before left open, and writes those still
open under its own ``batch_id=<n>``. A micro-batch costs a few shuffles of its
events and of the open orders, however many orders there are.

Alerts go to ``batch_id=<n>`` of an output table. Both tables are written with
overwrite, so that a stop and restart neither loses an alert nor raises one
twice. A later delivery adds a row, which :func:`read_alerts` merges into the
alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revrisk.session import path_exists
from revrisk.sources.sinks import delete_folder

PURCHASE, DELIVERY = "purchase", "delivery"
# Deliveries carry no estimated time; what they say of customer and seller is ignored.
EVENT_SCHEMA = "event_time timestamp_ntz, event string, order_id string, customer_id string, seller_id string, estimated timestamp_ntz"
ALERT_SCHEMA = "order_id string, customer_id string, seller_id string, overdue_since timestamp_ntz, delivered_at timestamp_ntz"

# ``latest`` is the time of the latest event so far, on a row without an order.
OPEN_SCHEMA = f"{ALERT_SCHEMA}, alerted boolean, latest timestamp_ntz"


def follow_orders(known: DataFrame, events: DataFrame) -> DataFrame:
    """The orders of ``known`` (see ``OPEN_SCHEMA``) after ``events``. Of two
    purchase events of an order, the newer one counts."""
    purchase = F.col("event") == PURCHASE
    overdue_since = F.date_add(F.to_date("estimated"), 1).cast("timestamp_ntz")
    about = ("customer_id", "seller_id", "overdue_since")
    heard = events.withColumn("overdue_since", overdue_since).select(
        "order_id",
        F.when(purchase, F.struct("event_time", *about)).alias("bought"),
        F.when(~purchase, F.col("event_time")).alias("delivered_at"),
        F.lit(False).alias("alerted"),
    )
    # What is known of an order is older than any event.
    before = F.when(F.col("overdue_since").isNotNull(), F.struct(F.lit(None).cast("timestamp_ntz").alias("event_time"), *about))
    kept = known.where(F.col("order_id").isNotNull()).select("order_id", before.alias("bought"), "delivered_at", "alerted")
    both = kept.union(heard).groupBy("order_id").agg(F.max("bought").alias("bought"), F.min("delivered_at").alias("delivered_at"), F.bool_or("alerted").alias("alerted"))
    return both.select("order_id", *[f"bought.{c}" for c in about], "delivered_at", "alerted")


def order_event_stream(spark: SparkSession, source_path: str) -> DataFrame:
    """The event files under ``source_path`` (see ``EVENT_SCHEMA``) as a stream."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(source_path)


def start_overdue_alerts(
    spark: SparkSession, events: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start watching ``events``, which arrive in order of time, file by file."""
    columns = ("order_id", "customer_id", "seller_id", "overdue_since", "delivered_at")
    written: list[str] = []

    def open_orders(batch_id: int) -> str:
        return f"{checkpoint_path}/open_orders/batch_id={batch_id}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = session.read.schema(OPEN_SCHEMA).parquet(open_orders(batch_id - 1)) if batch_id else session.createDataFrame([], OPEN_SCHEMA)
        times = known.select("latest").union(batch.select("event_time"))
        latest: dt.datetime | None = times.agg(F.max("latest")).first()[0]
        now = F.lit(latest).cast("timestamp_ntz")
        delivered = F.col("delivered_at").isNotNull()
        late = F.coalesce(F.when(delivered, F.col("delivered_at") >= F.col("overdue_since")).otherwise(F.col("overdue_since") <= now), F.lit(False))
        orders = follow_orders(known, batch).withColumn("late", late).persist()
        changed = (F.col("late") & ~F.col("alerted")) | (F.col("alerted") & delivered)
        orders.where(changed).select(*columns).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        still_open = orders.where(F.col("overdue_since").isNull() | ~delivered).select(*columns, F.col("alerted") | F.col("late"), F.lit(None).cast("timestamp_ntz"))
        clock = session.range(1).select(*[F.lit(None)] * (len(columns) + 1), now)
        still_open.union(clock).toDF(*columns, "alerted", "latest").write.mode("overwrite").parquet(open_orders(batch_id))
        orders.unpersist()
        # A restart repeats this micro-batch at most, from what the one before left open.
        written.append(open_orders(batch_id))
        if len(written) > 2:
            delete_folder(session, written.pop(0))

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per order that was overdue, with its delivery once known."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    written = spark.read.schema(ALERT_SCHEMA).parquet(output_path)
    return written.groupBy("order_id").agg(*[F.max(c).alias(c) for c in ("customer_id", "seller_id", "overdue_since", "delivered_at")])
