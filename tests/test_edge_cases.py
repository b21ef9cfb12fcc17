"""Edge cases of parsing, metrics and jobs. All rows are made up."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from revrisk.functions.times import parse_time_text
from revrisk.plans import experiments, modeling, prepare
from revrisk.plans.evaluation import metrics_summary
from revrisk.plans.scoring import parse_requests, stand_in_risk
from revrisk.plans.training import split_metrics
from revrisk.sources.tables import load_table

BODY = '{"order_value": 4.69, "freight_value": 2.01, "num_items": 1, "payment_type": "boleto", "seller_id": "s", "product_category": "toys", "customer_state": "SP"}'


def test_unscored_reviews_count_in_split_metrics(spark):
    rows = [("a", "validation", 1, 1, 0.9), ("b", "validation", 0, 5, 0.1), ("c", "validation", 0, None, 0.95), ("d", "test", 1, 1, 0.0)]
    scored = spark.createDataFrame(rows, "order_id string, split string, target int, review_score bigint, probability double")
    assert split_metrics(scored, "validation")["roc_auc"] == pytest.approx(0.5)


@pytest.mark.parametrize("tail", [" x", "}", ' {"a": 1}', ", 1", "] }", ', "c": 1'])
def test_text_after_the_object_is_malformed(spark, tail):
    rows = spark.createDataFrame([(1, BODY + tail), (2, BODY + " \n")], "request_id bigint, body string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    assert {r["request_id"]: r["error"] for r in parse_requests(rows).collect()} == {1: "malformed_json", 2: None}


def test_exact_share_meets_the_medium_band(spark):
    rows = spark.createDataFrame([(1, BODY)], "request_id bigint, body string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    assert stand_in_risk(parse_requests(rows)).first()["risk_level"] == "medium"


def test_large_ids_survive_csv(spark, tmp_path):
    (tmp_path / "score_requests.csv").write_text("request_id,received_at,body\n9215963858141004856,2018-09-01 00:00:00,x\n3.0,2018-09-01 00:00:00,x\n")
    assert sorted(r["request_id"] for r in load_table(spark, str(tmp_path), "score_requests").collect()) == [3, 9215963858141004856]


def test_trailing_line_break_is_not_a_time(spark):
    rows = spark.createDataFrame([("2018-01-01",), ("2018-01-01\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time_text("t")).collect()] == [False, True]


def test_empty_sets_give_zero_counts(spark):
    scored = spark.createDataFrame([], "order_id string, label int, score double")
    row = metrics_summary(scored).first()
    assert (row["n"], row["n_pos"], row["roc_auc"]) == (0, 0, None)
    none = spark.createDataFrame([], "customer_id string, target int")
    people = spark.createDataFrame([], "customer_id string, customer_unique_id string")
    assert experiments.ab_readout(none, people).first()["z"] is None


def test_categories_without_a_translation_table(spark, tmp_path):
    (tmp_path / "products.csv").write_text("product_id,product_category_name\np,brinquedos\nq,\n")
    found = [r.asDict() for r in prepare.category_english_job(spark, str(tmp_path)).collect()]
    assert sorted(v for r in found for k, v in r.items() if k != "product_id" and "english" in k) == ["", "brinquedos"]


def test_missing_optional_and_clashing_columns(spark, small_dir):
    tables = modeling.modeling_inputs(spark, small_dir)
    whole = {r["order_id"]: r for r in modeling.build_modeling_table(tables).collect()}
    fewer = dict(
        tables,
        customers=tables["customers"].drop("customer_city"),
        products=tables["products"].drop("product_weight_g"),
        order_reviews=tables["order_reviews"].drop("review_creation_date"),
        market_orders=tables["market_orders"].withColumns({"payment_type": F.lit("cash"), "a.b": F.lit(1)}),
    )
    rows = modeling.build_modeling_table(fewer).collect()
    assert sorted(r["order_id"] for r in rows) == sorted(whole)
    for r in rows:
        assert (r["customer_city"], r["product_weight_g"], r["payment_type"], r["a.b"]) == (None, None, "cash", 1)
        before = whole[r["order_id"]]
        assert all(r[c] == before[c] for c in ("customer_state", "product_length_cm", "payment_value", "order_value", "seller_lat"))
    # The orders' own seller is the one whose details are joined.
    seller = tables["sellers"].where("seller_state IS NOT NULL").first()
    rows = modeling.build_modeling_table(dict(tables, market_orders=tables["market_orders"].withColumn("seller_id", F.lit(seller["seller_id"])))).collect()
    assert {(r["seller_id"], r["seller_state"]) for r in rows} == {(seller["seller_id"], seller["seller_state"])}
