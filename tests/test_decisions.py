"""Calibration, the outreach queue and monthly promotion of models."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revrisk.functions.times import parse_time_text
from revrisk.operators.indexing import ranked
from revrisk.plans import training as tr
from revrisk.plans.calibration import calibrated_probabilities, with_calibration
from revrisk.plans.experiments import FOLD_MONTHS, champion, retrain_and_promote, rolling_retrain
from revrisk.plans.modeling import modeling_inputs
from revrisk.plans.outreach import risk_queue
from tests.test_models import _features


@pytest.fixture(scope="module")
def features(spark):
    return _features(spark).cache()


@pytest.fixture(scope="module")
def model(features):
    return tr.fit_model(features, tr.LOGISTIC)


def closest_rising(points: list[tuple[float, float, int]]) -> list[float]:
    """Non-decreasing values closest to the points' shares: merge neighbours that fall."""
    blocks = []
    for _, share, n in sorted(points):
        blocks.append([share * n, n, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [total / n for total, n, width in blocks for _ in range(width)]


def test_calibration_is_the_closest_rising_function(spark, features, model, tmp_path):
    held_out = features.where(F.col("split") != "train")
    # Rows with equal features get equal probabilities.
    held_out = held_out.union(held_out.where("split = 'validation'").limit(40).withColumn("target", 1 - F.col("target")))
    calibrated = with_calibration(model, held_out.where("split = 'validation'"))
    calibrated.save(str(tmp_path / "model"))
    rows = calibrated_probabilities(PipelineModel.load(str(tmp_path / "model")), held_out).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in calibrated_probabilities(calibrated, held_out).collect()]
    fitted = [r for r in rows if r["split"] == "validation"]
    shares = {}
    for r in fitted:
        shares.setdefault(r["raw_probability"], []).append(r["target"])
    raw = sorted(shares)
    values = closest_rising([(p, sum(shares[p]) / len(shares[p]), len(shares[p])) for p in raw])
    assert {r["raw_probability"]: r["probability"] for r in fitted} == pytest.approx(dict(zip(raw, values)))
    for r in rows:
        after = next((i for i, p in enumerate(raw) if p >= r["raw_probability"]), len(raw))
        if after in (0, len(raw)):
            expected = values[min(after, len(raw) - 1)]
        else:
            part = (r["raw_probability"] - raw[after - 1]) / (raw[after] - raw[after - 1])
            expected = values[after - 1] + part * (values[after] - values[after - 1])
        assert r["probability"] == pytest.approx(expected, abs=1e-9) and 0 <= r["probability"] <= 1
    brier = {c: sum((r[c] - r["target"]) ** 2 for r in fitted) for c in ("probability", "raw_probability")}
    assert brier["probability"] <= brier["raw_probability"]
    assert sum(r["probability"] for r in fitted) == pytest.approx(sum(r["target"] for r in fitted))
    uncalibrated = calibrated_probabilities(with_calibration(model, held_out.limit(0)), held_out).collect()
    assert all(r["probability"] == r["raw_probability"] for r in uncalibrated)


def test_places_are_gapless_however_many_rows_tie(spark):
    rows = spark.range(5000).selectExpr("id AS key", "if(id % 10 < 8, 0.5D, rand(3)) AS score").repartition(7)
    placed = ranked(rows, "place", F.desc("score"), "key").collect()
    assert [r["place"] for r in sorted(placed, key=lambda r: (-r["score"], r["key"]))] == list(range(1, 5001))
    assert ranked(rows.limit(0), "place", "key").count() == 0


def test_queue_holds_open_orders_and_ignores_what_comes_later(spark, small_dir, model):
    tables = modeling_inputs(spark, small_dir)
    as_of = dt.datetime(2018, 8, 1)
    now = F.lit(as_of).cast("timestamp_ntz")
    queue = risk_queue(tables, model, as_of).collect()
    reviewed = {r["order_id"] for r in tables["order_reviews"].where(parse_time_text("review_creation_date") < now).collect()}
    times = {c: parse_time_text(c) for c in ("order_purchase_timestamp", "order_delivered_customer_date")}
    waiting = {
        r["order_id"]: r["customer_id"]
        for r in tables["market_orders"].withColumns(times).collect()
        if r["order_purchase_timestamp"] and r["order_purchase_timestamp"] < as_of and r["order_status"] not in ("canceled", "unavailable")
        if not (r["order_delivered_customer_date"] and r["order_delivered_customer_date"] < as_of) and r["order_id"] not in reviewed
    }
    assert {r["order_id"]: r["customer_id"] for r in queue} == waiting and len(queue) == len(waiting) > 5
    assert [r["priority"] for r in sorted(queue, key=lambda r: (-r["risk_probability"], r["order_id"]))] == list(range(1, len(queue) + 1))
    earlier = dict(tables)
    earlier["order_reviews"] = tables["order_reviews"].where(parse_time_text("review_creation_date") < now)
    delivered = F.col("order_delivered_customer_date")
    earlier["market_orders"] = tables["market_orders"].withColumn("order_delivered_customer_date", F.when(parse_time_text(delivered) < now, delivered))
    assert {tuple(r) for r in risk_queue(earlier, model, as_of).collect()} == {tuple(r) for r in queue}


def test_a_challenger_is_promoted_only_if_it_ranks_better(spark, features, tmp_path):
    draw = random.Random(5)
    # Rows of four months; in the first, all are alike, so its successor has no model to challenge with.
    month = F.element_at(F.array(*[F.lit(draw.randint(1, 4)) for _ in range(97)]), F.expr("int(substring(order_id, 2)) % 97 + 1"))
    rows = features.withColumn("order_purchase_timestamp", F.make_timestamp_ntz(F.lit(2018), month, F.lit(3), F.lit(0), F.lit(0), F.lit(0)))
    rows = rows.withColumn("target", F.when(F.month("order_purchase_timestamp") == 1, 0).otherwise(F.col("target"))).cache()
    rounds = retrain_and_promote(spark, rows, str(tmp_path / "registry")).collect()
    folds = {r["fold_month"]: r for r in rolling_retrain(spark, rows).collect()}
    assert [r["round_month"] for r in rounds] == FOLD_MONTHS[:4] == sorted(folds)
    held = None
    for r in rounds:
        fold = folds[r["round_month"]]
        assert (r["n_eval"], r["challenger_pr_auc"], r["champion_month"]) == (fold["n_eval"], fold["pr_auc"], held)
        assert (r["champion_pr_auc"] is None) == (held is None)
        better = held is not None and r["challenger_pr_auc"] is not None and r["challenger_pr_auc"] > r["champion_pr_auc"]
        assert r["promoted"] == (fold["pr_auc"] is not None and (held is None or better))
        held = r["round_month"] if r["promoted"] else held
    assert [r["promoted"] for r in rounds[:3]] == [False, False, True]
    version, saved = champion(spark, str(tmp_path / "registry"))
    assert version == held.isoformat()
    fold_rows = rows.withColumn("split", F.when(F.col("order_purchase_timestamp") < F.lit(held).cast("timestamp_ntz"), "train"))
    again = tr.fit_model(fold_rows, tr.LOGISTIC)
    scores = [{r["order_id"]: r["probability"] for r in tr.score_rows(m, rows).collect()} for m in (saved, again)]
    assert scores[0] == pytest.approx(scores[1])
    assert tr.read_log(spark, str(tmp_path / "registry")).count() == 2
