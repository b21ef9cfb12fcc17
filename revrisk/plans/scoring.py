"""Scoring of prediction requests: parse, quarantine, enrich, predict, band
and explain.

Request bodies are parsed with Spark's VARIANT type, which keeps each JSON
value's type (a number written as text stays text), so validation needs no
Python. Seller history is joined as of each request's ``received_at`` with
the same bucketed as-of sums the training features use, so a request and a
training row with the same facts get the same history.

The batch path here and the streaming path in
:mod:`revrisk.streaming.requests` share :func:`score_valid`, so both give
the same rows for the same requests.

Where history up to a period old will do, :func:`score_with_snapshots` joins
the seller snapshot of each request's period instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.functions.bands import risk_level
from revrisk.functions.ids import with_short_ids
from revrisk.operators.asof import HISTORY_COLUMNS, first_purchases, history_at
from revrisk.operators.explain import Explainer, explain, top_features
from revrisk.operators.snapshots import SellerHistory
from revrisk.plans.features import NUMERIC_FEATURES, stored_seller_events
from revrisk.plans.modeling import modeling_inputs
from revrisk.plans.training import best_model_path, load_explainer, model_inputs, probability_of_one, registry
from revrisk.session import run_path
from revrisk.sources.sinks import stored_copy
from revrisk.sources.tables import load_table

DEFAULT_TOP_K = 3

# The request body: seven fields, checked in this order, with the JSON kind
# each must have.
REQUEST_FIELDS = (
    ("order_value", "number"),
    ("freight_value", "number"),
    ("num_items", "integer"),
    ("payment_type", "string"),
    ("seller_id", "string"),
    ("product_category", "string"),
    ("customer_state", "string"),
)
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = (*_INTEGER_TYPES, "FLOAT", "DOUBLE")
# White space of any kind, line breaks included, at either end of a text.
OUTER_SPACE = r"(?U)^\s+|\s+\z"


def _field_check(body: Column, json_type: Column, name: str, kind: str) -> tuple[Column, Column]:
    """The field's parsed value (null unless it passes) and its error, from
    the parsed body and the field's JSON type name."""
    path = f"$.{name}"
    missing = json_type.isNull() | (json_type == F.lit("VOID"))
    if kind == "string":
        text = F.regexp_replace(F.try_variant_get(body, path, "string"), OUTER_SPACE, "")
        if name == "customer_state":
            text = F.upper(text)
        ok_type = json_type == F.lit("STRING")
        missing = missing | (ok_type & (text == F.lit("")))
        value = text
        negative = F.lit(False)
    else:
        if kind == "integer":
            ok_type = json_type.isin(*_INTEGER_TYPES)
            value = F.try_variant_get(body, path, "bigint")
        else:
            ok_type = json_type.isin(*_NUMBER_TYPES) | json_type.startswith("DECIMAL")
            value = F.try_variant_get(body, path, "double")
        negative = ok_type & (value < 0)
    error = (
        F.when(missing, F.lit(f"missing:{name}"))
        .when(~ok_type, F.lit(f"bad_type:{name}"))
        .when(negative, F.lit(f"negative:{name}"))
    )
    return F.when(error.isNull(), value), error


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Typed fields and the first failure (``error``) of each request row.
    Rows are not deduplicated here.

    The body is parsed once and each field's JSON type named once, in
    separate projections, so the checks reuse them instead of re-parsing.
    """
    # The parser stops after the first value. Only a body that is one value
    # and nothing else also parses inside brackets and inside an object.
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull()
    parsed = requests.select("request_id", "received_at", F.when(alone, F.try_parse_json(F.col("body"))).alias("_v"))
    typed = parsed.select(
        "*",
        F.schema_of_variant(F.col("_v")).alias("_t"),
        *[F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.{name}", "variant")).alias(f"_t_{name}") for name, _ in REQUEST_FIELDS],
    )
    values, errors = [], []
    for name, kind in REQUEST_FIELDS:
        value, error = _field_check(F.col("_v"), F.col(f"_t_{name}"), name, kind)
        values.append(value.alias(name))
        errors.append(error)
    is_object = F.coalesce(F.col("_t").startswith("OBJECT"), F.lit(False))
    error = F.when(~is_object, F.lit("malformed_json")).otherwise(F.coalesce(*errors))
    return typed.select("request_id", "received_at", *values, error.alias("error"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One parsed row per distinct ``request_id`` (replays are exact repeats)."""
    return parse_request_bodies(requests.dropDuplicates(["request_id"]))


def enrich_requests(valid: DataFrame, events: DataFrame, sellers: DataFrame | None) -> DataFrame:
    """Seller history as of ``received_at`` and whether the seller is known,
    for valid parsed requests. ``events`` are the stored ones of all sellers."""
    events = with_short_ids(events)
    probes = with_short_ids(valid.select("request_id", "seller_id", F.col("received_at").alias("cutoff")))
    history = history_at(events, first_purchases(events), probes, "request_id")
    out = valid.select("request_id", "seller_id").join(history, "request_id", "left")
    if sellers is None:
        known = F.lit(None).cast("boolean")
        return out.select("request_id", "seller_id", known.alias("seller_known"), *HISTORY_COLUMNS)
    known_ids = sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return out.join(known_ids, "seller_id", "left").select(
        "request_id", "seller_id", F.coalesce(F.col("_known"), F.lit(False)).alias("seller_known"), *HISTORY_COLUMNS
    )


def request_features(valid: DataFrame, enriched: DataFrame) -> DataFrame:
    """Model inputs of valid requests; features a request does not carry
    are null and filled by the model's fitted imputer."""
    carried = set(valid.columns) | set(HISTORY_COLUMNS)
    absent = {c: F.lit(None).cast("double") for c in NUMERIC_FEATURES if c not in carried}
    joined = valid.join(enriched.select("request_id", *HISTORY_COLUMNS), "request_id", "left")
    return joined.withColumns(absent)


def batch_score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``request_id``, the transformed features and ``risk_probability``."""
    scored = probability_of_one(model.transform(model_inputs(features)))
    return scored.withColumnRenamed("probability", "risk_probability")


def prediction_response(scored: DataFrame, explainer: Explainer, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Probability, risk level, the top-``k`` features and the JSON response."""
    explained = explain(scored, explainer, "request_id", keep=("received_at", "risk_probability"))
    out = explained.select(
        "request_id",
        "received_at",
        "risk_probability",
        risk_level(F.col("risk_probability")).alias("risk_level"),
        top_features(F.col("attributions"), k).alias("top_features"),
    )
    response = F.to_json(F.struct("risk_probability", "risk_level", "top_features"))
    return out.withColumn("response", response)


def score_valid(valid: DataFrame, history: DataFrame, model: PipelineModel, explainer: Explainer, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The response rows of valid parsed requests, given their sellers'
    ``history`` (request_id and the history columns)."""
    return prediction_response(batch_score(request_features(valid, history), model), explainer, k)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid requests with their reason, for the quarantine output."""
    return parsed.where(F.col("error").isNotNull()).select("request_id", "received_at", "error")


def score_requests_batch(
    spark: SparkSession,
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    model_path: str,
    responses_path: str | None = None,
    quarantine_path: str | None = None,
    k: int = DEFAULT_TOP_K,
    events: DataFrame | None = None,
) -> DataFrame:
    """Parse, quarantine, enrich, predict, band and explain a batch of
    requests with the model saved at ``model_path``. Writes the quarantine
    and response tables when paths are given. Seller history comes from the
    stored ``events`` or, without them, from ``tables``."""
    model = PipelineModel.load(model_path)
    explainer = load_explainer(spark, model_path, model)
    parsed = stored_copy(spark, parse_requests(requests), "parsed-requests")
    events = stored_seller_events(spark, tables) if events is None else events
    valid = parsed.where(F.col("error").isNull())
    responses = score_valid(valid, enrich_requests(valid, events, tables.get("sellers")), model, explainer, k)
    if quarantine_path is not None:
        quarantined(parsed).write.mode("overwrite").parquet(quarantine_path)
    if responses_path is not None:
        responses.write.mode("overwrite").parquet(responses_path)
        responses = spark.read.parquet(responses_path)
    return responses.select("request_id", "received_at", "risk_probability", "risk_level", "top_features")


def score_with_snapshots(parsed: DataFrame, history: SellerHistory, model: PipelineModel) -> DataFrame:
    """Probability and risk level of each valid request, with its seller's
    history as of the latest refresh before the request."""
    valid = parsed.where(F.col("error").isNull())
    snapshot = history.at_refresh(valid)
    scored = batch_score(request_features(valid, snapshot), model).join(snapshot.select("request_id", "snapshot_as_of"), "request_id")
    return scored.select(
        "request_id",
        "received_at",
        "seller_id",
        "snapshot_as_of",
        F.col("seller_order_volume").cast("bigint").alias("seller_order_volume"),
        "seller_avg_rating",
        "seller_late_delivery_rate",
        F.col("seller_tenure_days").cast("bigint").alias("seller_tenure_days"),
        "risk_probability",
        risk_level(F.col("risk_probability")).alias("risk_level"),
    )


def stand_in_risk(parsed: DataFrame) -> DataFrame:
    """Freight share of valid requests as a transparent probability, banded.

    A share that equals a band's limit but for the last bits of its division
    belongs to the band above, so shares are compared at 12 decimals.
    """
    order_value, freight = F.col("order_value"), F.col("freight_value")
    p = freight / (order_value + freight)
    return parsed.where(F.col("error").isNull() & (order_value + freight > 0)).select(
        "request_id", p.alias("probability"), risk_level(F.round(p, 12)).alias("risk_level")
    )


def request_error_summary(parsed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Requests per validation outcome, their share, and how many name a
    seller that is not in ``sellers``."""
    known = sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct().withColumn("_known", F.lit(1))
    flagged = parsed.join(known, "seller_id", "left").withColumn(
        "unknown_seller", F.when(F.col("seller_id").isNotNull() & F.col("_known").isNull(), 1).otherwise(0)
    )
    counts = flagged.groupBy("error").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("unknown_seller").cast("bigint").alias("n_unknown_seller")
    )
    # One row per distinct error value, so the total is a window over a
    # table of a few dozen rows.
    total = F.sum("n_requests").over(Window.partitionBy())
    return counts.select("error", "n_requests", (F.col("n_requests") / total).alias("share"), "n_unknown_seller")


# Job entry points of the form (spark, data_dir) -> DataFrame.

SCORING_INPUTS = ("market_orders", "order_reviews", "order_items", "sellers")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "score_requests")


def scoring_inputs(spark: SparkSession, data_dir: str) -> tuple[dict, DataFrame, str]:
    """The raw inputs, the stored seller events and the saved best model. If it
    must be trained first, that reads the same events."""
    tables = modeling_inputs(spark, data_dir)
    events = stored_seller_events(spark, tables)
    return tables, events, best_model_path(spark, tables, registry(spark, data_dir), events=events)


def parse_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed request; those with an error are also written to the
    job's quarantine folder."""
    parsed = stored_copy(spark, parse_requests(_requests(spark, data_dir)), "parsed-requests")
    parsed.where(F.col("error").isNotNull()).write.parquet(run_path(spark, "request-quarantine", data_dir))
    return parsed


def request_error_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_error_summary(parse_requests(_requests(spark, data_dir)), load_table(spark, data_dir, "sellers"))


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = stored_copy(spark, parse_requests(_requests(spark, data_dir)), "parsed-requests")
    return parsed.where(F.col("error").isNull())


def risk_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of all valid requests. These are read from stored rows, as Spark
    would otherwise parse a body anew for every check in its filters."""
    return stand_in_risk(_valid_requests(spark, data_dir))


def enrich_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: load_table(spark, data_dir, name) for name in SCORING_INPUTS}
    valid = _valid_requests(spark, data_dir)
    return enrich_requests(valid, stored_seller_events(spark, tables), tables["sellers"])


def _scored_requests(spark: SparkSession, data_dir: str):
    tables, events, path = scoring_inputs(spark, data_dir)
    model = PipelineModel.load(path)
    valid = _valid_requests(spark, data_dir)
    enriched = enrich_requests(valid, events, tables["sellers"])
    return batch_score(request_features(valid, enriched), model), load_explainer(spark, path, model)


def batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_requests(spark, data_dir)[0].select("request_id", "risk_probability")


def feature_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, explainer = _scored_requests(spark, data_dir)
    return explain(scored, explainer, "request_id")


def prediction_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, explainer = _scored_requests(spark, data_dir)
    return prediction_response(scored, explainer).select(
        "request_id", "risk_probability", "risk_level", "top_features", "response"
    )


def score_requests_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, events, path = scoring_inputs(spark, data_dir)
    out = run_path(spark, "scored-requests", data_dir)
    return score_requests_batch(
        spark, _requests(spark, data_dir), tables, path, responses_path=f"{out}/responses", quarantine_path=f"{out}/quarantine", events=events
    )


def seller_snapshot_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests against daily seller snapshots; responses and
    quarantined requests are written to the run's folder."""
    _, events, path = scoring_inputs(spark, data_dir)
    out = run_path(spark, "snapshot-scored-requests", data_dir)
    parsed = stored_copy(spark, parse_requests(_requests(spark, data_dir)), "parsed-requests")
    quarantined(parsed).write.parquet(f"{out}/quarantine")
    history = SellerHistory(spark, f"{out}/sellers")
    history.add_events(events)
    score_with_snapshots(parsed, history, PipelineModel.load(path)).write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")
