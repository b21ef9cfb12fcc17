"""Continuous request scoring with Structured Streaming.

Requests are read as a stream with a declared schema. Replays are dropped
by a streaming deduplication on ``request_id`` (its state holds one id per
request, kept by the checkpoint), so a replay is answered once however late
it arrives. Each micro-batch is then scored by the same code as the batch
job, and written under ``batch_id=<n>`` of the output and quarantine tables
with overwrite: a micro-batch replayed after a failure replaces its own
output instead of adding to it, and the checkpoint makes a restart resume
at the first unfinished micro-batch.

Seller history comes from daily snapshots plus the events since: a micro-batch
reads the days that its requests fall in, not the whole history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revrisk.operators.snapshots import SellerHistory
from revrisk.plans.features import stored_seller_events
from revrisk.plans.scoring import DEFAULT_TOP_K, parse_request_bodies, quarantined, score_valid
from revrisk.plans.training import FEATURE_SET_VERSION, load_explainer
from revrisk.session import dataset_key, path_exists, scratch_path, stream_source, work_dir

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)
RESPONSE_COLUMNS = ("request_id", "received_at", "risk_probability", "risk_level", "top_features")
RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, risk_probability double, risk_level string, "
    "top_features array<struct<feature:string,impact:double>>"
)


def request_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request files under ``source_path`` as a stream."""
    path, options = stream_source(spark, source_path)
    reader = spark.readStream.schema(REQUEST_SCHEMA).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_request_scoring(
    spark: SparkSession,
    stream: DataFrame,
    tables: Mapping[str, DataFrame],
    model_path: str,
    output_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    k: int = DEFAULT_TOP_K,
    events: DataFrame | None = None,
) -> StreamingQuery:
    """Start scoring ``stream``; responses go to ``output_path`` and invalid
    requests with their reason to ``quarantine_path``. Seller history comes
    from the stored ``events`` or, without them, from ``tables``."""
    model = PipelineModel.load(model_path)
    explainer = load_explainer(spark, model_path, model)
    history = SellerHistory(spark, scratch_path(spark, "seller-history"))
    history.add_events(stored_seller_events(spark, tables) if events is None else events)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        valid = parsed.where(F.col("error").isNull())
        responses = score_valid(valid, history.at_receipt(valid), model, explainer, k).select(*RESPONSE_COLUMNS)
        responses.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        quarantined(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        parsed.unpersist()

    parsed = parse_request_bodies(stream.dropDuplicates(["request_id"]))
    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """All responses written so far, without the micro-batch column."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    return spark.read.parquet(output_path).select(*RESPONSE_COLUMNS)


# Job entry point of the form (spark, data_dir) -> DataFrame.


def stream_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every request available under ``data_dir`` and stop; a later
    run resumes from the checkpoint and answers only new requests."""
    from revrisk.plans.scoring import scoring_inputs

    tables, events, model_path = scoring_inputs(spark, data_dir)
    base = work_dir(spark, f"streams/v{FEATURE_SET_VERSION}/{dataset_key(data_dir)}/requests")
    stream = request_stream(spark, f"{data_dir.rstrip('/')}/score_requests.parquet")
    query = start_request_scoring(
        spark, stream, tables, model_path, f"{base}/responses", f"{base}/quarantine", f"{base}/checkpoint", events=events
    )
    query.awaitTermination()
    return read_responses(spark, f"{base}/responses")
