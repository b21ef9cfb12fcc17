"""Tree explanations against averages over every order of the features."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from revrisk.operators import explain as ex

SLOTS = ["value__imp", "rating__imp", "state__a", "state__b", "unused__imp"]


def expected(nodes: dict, node: dict, x: list[float], known: set[int]) -> float:
    """A tree's mean prediction when only the ``known`` slots of x are."""
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    slot = node["split"]["featureIndex"]
    if slot in known:
        return expected(nodes, left if x[slot] <= node["split"]["leftCategoriesOrThreshold"][0] else right, x, known)
    return sum(child["rawCount"] * expected(nodes, child, x, known) for child in (left, right)) / node["rawCount"]


def test_impacts_are_means_over_all_orders(spark, tmp_path, monkeypatch):
    draw = random.Random(2)
    rows = [([draw.random(), draw.random(), float(i % 2), float(i % 3 == 0), 1.0],) for i in range(400)]
    rows = [(x, float(draw.random() < 0.1 + 0.6 * (x[0] > 0.5) * x[2] + 0.3 * (x[1] < x[0]))) for (x,) in rows]
    df = spark.createDataFrame(rows, "x array<double>, label double").withColumn("features", array_to_vector("x"))
    model = GBTClassifier(maxIter=4, maxDepth=4, seed=1).fit(df)
    model.save(str(tmp_path / "trees"))
    trees = {}
    for r in spark.read.parquet(str(tmp_path / "trees" / "data")).collect():
        trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"].asDict(recursive=True)
    sample = [x for x, _ in rows[:12]]
    orders = list(permutations(range(len(SLOTS))))
    brute = np.zeros((len(sample), len(SLOTS)))
    for tree, weight in enumerate(model.treeWeights):
        nodes = trees[tree]
        for i, x in enumerate(sample):
            worth = {frozenset(o[:k]): None for o in orders for k in range(len(o) + 1)}
            worth = {known: expected(nodes, nodes[0], x, set(known)) for known in worth}
            for order in orders:
                for k, slot in enumerate(order):
                    brute[i, slot] += 2 * weight * (worth[frozenset(order[: k + 1])] - worth[frozenset(order[:k])]) / len(orders)
    by_source = np.stack([brute[:, 0], brute[:, 1], brute[:, 2] + brute[:, 3], brute[:, 4]], axis=1)
    for table_slots in (10, 1):
        monkeypatch.setattr(ex, "TABLE_SLOTS", table_slots)
        explainer = ex.tree_explainer(spark, str(tmp_path / "trees"), list(model.treeWeights), SLOTS)
        assert explainer.sources == ["value", "rating", "state", "unused"]
        assert np.allclose(explainer.impacts(np.array(sample)), by_source, atol=1e-12)
    scored = model.transform(df)
    found = {r["feature"]: r for r in ex.drivers(scored, model, explainer).collect()}
    every = explainer.impacts(np.array([x for x, _ in rows]))
    for i, name in enumerate(explainer.sources):
        r = found[name]
        assert r["n"] == 400
        assert np.allclose([r["mean_impact"], r["mean_abs_impact"]], [every[:, i].mean(), np.abs(every[:, i]).mean()])
        assert abs(r["base_value"] + sum(f["mean_impact"] for f in found.values()) - r["mean_log_odds"]) < 1e-9
    assert found["unused"]["mean_abs_impact"] == 0
    none = ex.drivers(scored.where(F.lit(False)), model, explainer).collect()
    assert len(none) == 4 and all(r["n"] == 0 and r["mean_impact"] is None and r["base_value"] == explainer.base_value for r in none)
