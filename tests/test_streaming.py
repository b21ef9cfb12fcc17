"""Streaming jobs equal their batch counterparts, across a stop and a
restart with new files arriving in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revrisk.operators.rollups import first_sellers
from revrisk.plans.modeling import modeling_inputs
from revrisk.plans.scoring import score_requests_batch
from revrisk.plans.training import best_model_path
from revrisk.sources.tables import load_table
from revrisk.streaming.deliveries import EVENT_SCHEMA, order_event_stream, read_alerts, start_overdue_alerts
from revrisk.streaming.requests import read_responses, request_stream, start_request_scoring
from revrisk.streaming.reviews import read_counts, review_stream, seller_daily_counts, start_review_monitor


def _split_files(df, folder):
    """Write ``df`` as two files; every tenth row goes to both, as replays."""
    df.where(F.col("_half") == 0).drop("_half", "_r").coalesce(1).write.parquet(f"{folder}/part1")
    return df.where((F.col("_half") == 1) | (F.col("_r") % 10 == 0)).drop("_half")


def test_review_monitor_resumes_without_double_counting(spark, small_dir, tmp_path):
    reviews = load_table(spark, small_dir, "order_reviews")
    items = load_table(spark, small_dir, "order_items")
    numbered = reviews.withColumn("_r", F.monotonically_increasing_id()).withColumn("_half", (F.col("_r") % 2).cast("int"))
    source = tmp_path / "reviews"
    second = _split_files(numbered, str(source / "in"))
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    start_review_monitor(spark, review_stream(spark, str(source / "in" / "*")), items, out, ckpt).awaitTermination()
    second.drop("_r").coalesce(1).write.parquet(str(source / "in" / "part2"))
    start_review_monitor(spark, review_stream(spark, str(source / "in" / "*")), items, out, ckpt).awaitTermination()
    got = read_counts(spark, out)
    want = seller_daily_counts(reviews, first_sellers(items))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_request_stream_equals_batch_after_restart(spark, small_dir, tmp_path):
    tables = modeling_inputs(spark, small_dir)
    model = best_model_path(spark, tables, str(tmp_path / "registry"))
    requests = load_table(spark, small_dir, "score_requests")
    numbered = requests.withColumn("_r", F.col("request_id")).withColumn("_half", (F.col("request_id") % 2).cast("int"))
    folder = str(tmp_path / "requests")
    second = _split_files(numbered, folder)
    out, quarantine, ckpt = str(tmp_path / "out"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt")

    def run():
        stream = request_stream(spark, f"{folder}/*")
        start_request_scoring(spark, stream, tables, model, out, quarantine, ckpt).awaitTermination()

    run()
    second.drop("_r").coalesce(1).write.parquet(f"{folder}/part2")
    run()
    got = read_responses(spark, out)
    want = score_requests_batch(spark, requests, tables, model)
    assert got.count() == got.select("request_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("request_id").distinct().count() > 0


def test_overdue_orders_are_reported_at_their_deadline(spark, tmp_path):
    def at(day, hour=0, second=0):
        return dt.datetime(2020, 1, day, hour, 0, second)

    def bought(order, day, estimated):
        return (at(day), "purchase", order, f"customer of {order}", "s", at(estimated, 15))

    def delivered(order, time):
        return (time, "delivery", order, None, None, None)

    # Made-up orders; each list is one arrival of files.
    arrivals = [
        [bought("in time", 1, 4), bought("late", 1, 4), bought("at midnight", 1, 4), bought("never", 1, 4), bought("not yet due", 1, 20), bought("last second", 1, 4), delivered("early", at(3)), bought("overdue at once", 3, 1)],
        [delivered("in time", at(4, 23)), delivered("last second", dt.datetime(2020, 1, 4, 23, 59, 59, 999999))],
        [delivered("at midnight", at(5)), bought("early", 5, 9)],
        [delivered("late", at(7, 1, 2)), bought("due with the last event", 7, 7), delivered("not due", at(8))],
    ]
    due_now = {"never", "late", "overdue at once"}
    expected = [{"overdue at once"}, {"overdue at once"}, due_now | {"at midnight"}, due_now | {"at midnight", "due with the last event"}]
    out, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    for number, (events, overdue) in enumerate(zip(arrivals, expected, strict=True)):
        spark.createDataFrame(events, EVENT_SCHEMA).write.parquet(str(tmp_path / "events" / str(number)))
        start_overdue_alerts(spark, order_event_stream(spark, str(tmp_path / "events" / "*")), out, checkpoint).awaitTermination()
        alerts = {r["order_id"]: r for r in read_alerts(spark, out).collect()}
        assert set(alerts) == overdue
    assert alerts["late"].asDict() == {"order_id": "late", "customer_id": "customer of late", "seller_id": "s", "overdue_since": at(5), "delivered_at": at(7, 1, 2)}
    assert alerts["at midnight"]["delivered_at"] == at(5) and alerts["never"]["delivered_at"] is None
    raised = spark.read.parquet(out).where(F.col("delivered_at").isNull())
    assert raised.count() == raised.select("order_id").distinct().count()


def test_open_orders_outlive_their_micro_batch_in_one_table(spark, tmp_path):
    day = [dt.datetime(2020, 1, d) for d in range(1, 9)]
    # Made-up orders: one purchase a day, due the day after; the first is delivered on the last day.
    events = [(day[n], "purchase", f"order {n}", "c", "s", day[n]) for n in range(6)] + [(day[7], "delivery", "order 0", None, None, None)]
    for event in events:
        spark.createDataFrame([event], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
    stream = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "events"))
    out, checkpoint = str(tmp_path / "alerts"), tmp_path / "checkpoint"
    query = start_overdue_alerts(spark, stream, out, str(checkpoint))
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    # One table for a restart and the one before it, which a repeated micro-batch reads.
    batches = sorted(path.name for path in (checkpoint / "open_orders").iterdir())
    assert len(batches) == 2
    kept = spark.read.parquet(str(checkpoint / "open_orders" / batches[-1])).where("order_id is not null")
    assert {r["order_id"] for r in kept.collect()} == {f"order {n}" for n in range(1, 6)}
    assert {(r["order_id"], r["delivered_at"]) for r in read_alerts(spark, out).collect()} == {("order 0", day[7])} | {(f"order {n}", None) for n in range(1, 6)}
