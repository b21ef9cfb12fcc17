"""Ranking metrics against direct pairwise and sorted-list definitions."""

from __future__ import annotations

import random

from revrisk.operators.ranking import capture_by_decile, curve_metrics, top_k_metrics


def _brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _brute_ap(rows):
    scores = sorted({s for _, _, s in rows}, reverse=True)
    n_pos = sum(y for _, y, _ in rows)
    ap, seen, seen_pos = 0.0, 0, 0
    for s in scores:
        group = [y for _, y, t in rows if t == s]
        seen += len(group)
        seen_pos += sum(group)
        ap += (sum(group) / n_pos) * (seen_pos / seen)
    return ap


def _rows(seed=3, n=300):
    rng = random.Random(seed)
    # Scores on a coarse grid so that many ties occur.
    return [(f"o{i:04d}", 1 if rng.random() < 0.25 else 0, round(rng.random() * 20) / 20) for i in range(n)]


def test_curve_metrics(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "order_id string, label int, score double")
    got = curve_metrics(df).first()
    assert got["n"] == len(rows)
    assert abs(got["roc_auc"] - _brute_auc(rows)) < 1e-12
    assert abs(got["pr_auc"] - _brute_ap(rows)) < 1e-12


def test_top_k_breaks_ties_by_id(spark):
    rows = _rows(seed=5, n=201)
    df = spark.createDataFrame(rows, "order_id string, label int, score double")
    got = top_k_metrics(df).first()
    ranked = sorted(rows, key=lambda r: (-r[2], r[0]))
    k = got["k"]
    hits = sum(y for _, y, _ in ranked[:k])
    assert abs(got["precision_at_k"] - hits / k) < 1e-12
    assert abs(got["recall_at_k"] - hits / sum(y for _, y, _ in rows)) < 1e-12


def test_ties_among_ids_with_a_common_start(spark):
    rows = [(f"marketplace-order-{i:06d}", int(i % 7 == 0), 0.5) for i in range(1000)]
    df = spark.createDataFrame(rows, "order_id string, label int, score double").repartition(4)
    got = top_k_metrics(df, k=350).first()
    assert abs(got["precision_at_k"] - 50 / 350) < 1e-12


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([("a", 0, 0.1), ("b", 0, 0.2)], "order_id string, label int, score double")
    got = curve_metrics(df).first()
    assert got["roc_auc"] is None and got["pr_auc"] is None


def test_capture_and_grouped_top_k_match_sorted_lists(spark):
    # Many rows share one score, so the boundary is resolved inside it.
    rng = random.Random(11)
    rows = [(f"{rng.getrandbits(32):08x}", 1 if rng.random() < 0.3 else 0, 0.5 if rng.random() < 0.6 else rng.random(), g) for g in "ab" for _ in range(150)]
    rows.append((None, 1, 0.5, "a"))
    df = spark.createDataFrame(rows, "order_id string, label int, score double, g string")
    got = {r["g"]: r for r in top_k_metrics(df, by=["g"], fraction=0.35).collect()}
    for g in "ab":
        part = sorted([r for r in rows if r[3] == g], key=lambda r: (-r[2], r[0] is not None, r[0] or ""))
        k = -(-35 * len(part) // 100)
        hits = sum(r[1] for r in part[:k])
        assert got[g]["k"] == k
        assert abs(got[g]["precision_at_k"] - hits / k) < 1e-12
    ranked = sorted(rows, key=lambda r: (-r[2], r[0] is not None, r[0] or ""))
    total = sum(r[1] for r in rows)
    for r in capture_by_decile(df, ["label"]).collect():
        k = -(-r["decile"] * len(rows) // 10)
        assert r["k"] == k
        assert abs(r["label"] - sum(x[1] for x in ranked[:k]) / total) < 1e-12


def test_empty_set_gives_one_row(spark):
    df = spark.createDataFrame([], "order_id string, label int, score double")
    got = top_k_metrics(df).collect()
    assert len(got) == 1 and got[0]["k"] == 0 and got[0]["precision_at_k"] is None
    assert len(capture_by_decile(df, ["label"]).collect()) == 10
