"""Model fitting, saving and additive explanations on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revrisk.operators.explain import explain, top_features
from revrisk.plans import training as tr
from revrisk.plans.experiments import segment_models
from revrisk.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _features(spark, n=600, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        split = "train" if i < n * 0.6 else "validation" if i < n * 0.8 else "test"
        payment = rng.choice(["credit_card", "boleto", "voucher", None])
        value = rng.uniform(5, 400)
        rating = None if i % 17 == 0 else rng.uniform(1, 5)
        risk = 0.1 + 0.5 * (payment == "boleto") + (0.2 if rating is not None and rating < 2.5 else 0.0)
        target = 1 if rng.random() < risk else 0
        row = {c: rng.uniform(0, 10) for c in NUMERIC_FEATURES}
        row.update(
            order_id=f"o{i:05d}",
            split=split,
            target=target,
            review_score=2 if target else 5,
            order_value=value,
            seller_avg_rating=rating,
            payment_type=payment,
            product_category=rng.choice(["toys", "bed_bath", "sports"]),
            customer_state=rng.choice(["SP", "RJ"]),
            order_purchase_timestamp=dt.datetime(2018, 1, 1) + dt.timedelta(hours=i),
        )
        rows.append(row)
    cols = ["order_id", "split", "target", "review_score", "order_purchase_timestamp", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    schema = (
        "order_id string, split string, target int, review_score bigint, order_purchase_timestamp timestamp_ntz, "
        + ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
        + ", "
        + ", ".join(f"{c} string" for c in CATEGORICAL_FEATURES)
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _check_additive(spark, features, kind, tmp_path):
    model = tr.fit_model(features, kind)
    path = str(tmp_path / kind)
    model.write().overwrite().save(path)
    tr.save_explainer_data(spark, model, features, path)
    reloaded = PipelineModel.load(path)
    explainer = tr.load_explainer(spark, path, reloaded)
    assembled = reloaded.transform(tr.model_inputs(features))
    scored = tr.probability_of_one(assembled).select("order_id", "probability")
    before = {r["order_id"]: r["probability"] for r in tr.score_rows(model, features).collect()}
    rows = (
        explain(assembled, explainer, "order_id")
        .join(scored, "order_id")
        .select("order_id", "probability", "base_value", "attributions", top_features(F.col("attributions"), 3).alias("top"))
        .collect()
    )
    assert len(rows) == features.count()
    names = [a["feature"] for a in rows[0]["attributions"]]
    assert names == [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    for r in rows:
        assert r["probability"] == before[r["order_id"]]
        total = r["base_value"] + sum(a["impact"] for a in r["attributions"])
        assert abs(total - math.log(r["probability"] / (1 - r["probability"]))) < 1e-6
        impacts = sorted(r["attributions"], key=lambda a: (-abs(a["impact"]), a["feature"]))[:3]
        assert [a["feature"] for a in r["top"]] == [a["feature"] for a in impacts]
    return model


def test_logistic_is_additive_and_ignores_holdout_labels(spark, tmp_path):
    features = _features(spark)
    model = _check_additive(spark, features, tr.LOGISTIC, tmp_path)
    flipped = features.withColumn("target", F.when(F.col("split") == "train", F.col("target")).otherwise(1 - F.col("target")))
    a = {r["order_id"]: r["probability"] for r in tr.score_rows(model, features).collect()}
    b = {r["order_id"]: r["probability"] for r in tr.score_rows(tr.fit_model(flipped, tr.LOGISTIC), features).collect()}
    assert a == b


def test_boosted_trees_are_additive_and_repeatable(spark, tmp_path):
    features = _features(spark)
    model = _check_additive(spark, features, tr.BOOSTED_TREES, tmp_path)
    again = tr.fit_model(features, tr.BOOSTED_TREES)
    a = {r["order_id"]: r["probability"] for r in tr.score_rows(model, features).collect()}
    b = {r["order_id"]: r["probability"] for r in tr.score_rows(again, features).collect()}
    assert a == b


def test_select_best_on_empty_log(spark, tmp_path):
    row = tr.select_best(spark, str(tmp_path / "registry")).first()
    assert row["best_model"] is None and row["test_metrics"] == {}


def test_segment_without_any_history_gets_its_own_model(spark):
    features = _features(spark)
    new = F.substring("order_id", -1, 1) == "0"
    history = ("seller_avg_rating", "seller_late_delivery_rate", "seller_tenure_days")
    features = features.withColumns({"seller_order_volume": F.when(new, 0.0).otherwise(50.0), **{c: F.when(~new, F.col(c)) for c in history}})
    rows = segment_models(features, min_rows=20).collect()
    assert len(rows) == 600 and all(0 <= r["probability"] <= 1 for r in rows)
    assert {(r["segment"], r["used_model"]) for r in rows} == {("cold_start", "segment"), ("10-99", "segment")}
    rows = segment_models(features, min_rows=100).collect()
    assert {(r["segment"], r["used_model"]) for r in rows} == {("cold_start", "global"), ("10-99", "segment")}
