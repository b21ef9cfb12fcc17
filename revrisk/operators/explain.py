"""Additive explanations of a fitted classifier's log-odds: Shapley values.

An impact is the change in the model's expected log-odds when a feature-vector
slot becomes known, averaged over all orders in which the slots can become
known. Impacts of slots are then summed into their source feature (all one-hot
slots of a category into that category), so

    base_value + sum(impacts) == log-odds of the predicted probability.

* Logistic regression: an unknown slot stands at its training mean, so the
  impact of slot j is ``w_j * (x_j - mean_j)``.
* Boosted trees: a split on an unknown slot takes both branches, weighted by
  their training rows. A tree is the sum of its leaves, and a leaf's expected
  value is a product with one factor per slot on its path: whether the row
  meets the path's conditions on the slot if it is known, else the share of
  training rows that do. The average over all orders is then a polynomial in
  these factors, with no need to go through the orders. Spark's boosted trees
  give log-odds as twice the margin, so values are doubled.

The model description (coefficients or leaves) is bounded by the model size,
not the data; it is read once on the driver and shipped to the tasks, which
evaluate whole Arrow batches with numpy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Explainers travel to the executors with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT_SEPARATOR = "__"


def slot_names(df: DataFrame, features_col: str = "features") -> list[str]:
    """Names of the assembled vector's slots, from the column's ML metadata."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    size = int(meta.get("num_attrs", 0))
    names = [""] * size
    for group in meta.get("attrs", {}).values():
        for attr in group:
            names[int(attr["idx"])] = attr.get("name", "")
    return names


def source_of(slot: str) -> str:
    """The feature a slot was built from: the part before ``__``."""
    return slot.split(SLOT_SEPARATOR, 1)[0]


# Up to so many slots, a leaf keeps the impacts of every way to meet its conditions.
TABLE_SLOTS = 10


def leaf_impacts(met: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf of value 1 for each row of ``met``, which
    tells the slots whose conditions the row meets; ``share`` has the part of
    the training rows that go the leaf's way at each slot's splits."""
    n = len(share)
    result = np.empty(met.shape)
    for i in range(n):
        # Coefficient k sums the products over all ways to know k of the other slots.
        sums = np.zeros((len(met), n))
        sums[:, 0] = 1.0
        for j in set(range(n)) - {i}:
            sums[:, 1:] = sums[:, 1:] * share[j] + sums[:, :-1] * met[:, [j]]
            sums[:, 0] *= share[j]
        orders = np.array([factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)])
        result[:, i] = (met[:, i] - share[i]) * (sums @ orders)
    return result


@dataclass
class Leaf:
    """A leaf as the slots on its path, each with the range (above ``low``, up
    to ``high``) that leads to it and its share of the training rows."""

    value: float
    slots: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    table: np.ndarray | None = field(init=False, default=None)

    def __post_init__(self) -> None:
        n = len(self.slots)
        if n <= TABLE_SLOTS:
            ways = np.arange(2**n)[:, None] >> np.arange(n) & 1
            self.table = self.value * leaf_impacts(ways.astype(float), self.share)

    def add_impacts(self, x: np.ndarray, total: np.ndarray) -> None:
        met = (x[:, self.slots] > self.low) & (x[:, self.slots] <= self.high)
        if self.table is None:
            total[:, self.slots] += self.value * leaf_impacts(met.astype(float), self.share)
        else:
            total[:, self.slots] += self.table[met @ (1 << np.arange(len(self.slots)))]


@dataclass
class Explainer:
    """What impacts are computed from: ``coef`` and ``means`` per slot for a
    linear model, ``leaves`` for trees."""

    sources: list[str]
    slot_source: np.ndarray
    base_value: float
    coef: np.ndarray | None = None
    means: np.ndarray | None = None
    leaves: list[Leaf] = field(default_factory=list)

    def impacts(self, x: np.ndarray) -> np.ndarray:
        """Per-row impacts summed per source feature, shape (rows, sources)."""
        if self.coef is not None:
            per_slot = (x - self.means) * self.coef
        else:
            per_slot = np.zeros_like(x)
            for leaf in self.leaves:
                leaf.add_impacts(x, per_slot)
        return per_slot @ (self.slot_source[:, None] == np.arange(len(self.sources)))


def _sources(slots: list[str]) -> tuple[list[str], np.ndarray]:
    sources: list[str] = []
    index = []
    for slot in slots:
        name = source_of(slot)
        if name not in sources:
            sources.append(name)
        index.append(sources.index(name))
    return sources, np.asarray(index, dtype=np.int64)


def logistic_explainer(model: LogisticRegressionModel, slots: list[str], slot_means: list[float]) -> Explainer:
    coef = np.asarray(model.coefficients.toArray(), dtype=float)
    means = np.asarray(slot_means, dtype=float)
    sources, index = _sources(slots)
    base = float(model.intercept) + float(coef @ means)
    return Explainer(sources, index, base, coef=coef, means=means)


def log_odds(model: GBTClassificationModel | LogisticRegressionModel, raw_prediction: str = "rawPrediction") -> Column:
    """The predicted log-odds of 1 of a row that ``model`` has transformed."""
    return vector_to_array(F.col(raw_prediction))[1] * (2.0 if isinstance(model, GBTClassificationModel) else 1.0)


def tree_leaves(nodes: dict[int, dict], weight: float) -> list[Leaf]:
    """The leaves of one tree from its node rows as Spark saves them, by id."""
    leaves = []
    # Each entry has a node and, per slot on the way to it, low, high and share.
    open_nodes = [(nodes[0], {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if node["leftChild"] < 0:
            ranges = np.array(list(path.values())).reshape(-1, 3).T
            leaves.append(Leaf(weight * node["prediction"], np.array(list(path), dtype=np.int64), *ranges))
            continue
        split = node["split"]
        slot, values = split["featureIndex"], list(split["leftCategoriesOrThreshold"])
        children = [nodes[node["leftChild"]], nodes[node["rightChild"]]]
        if split["numCategories"] == 2 and len(values) == 1:
            # A 0/1 slot; the side of 1 may be the left one.
            children = children[::-1] if values[0] == 1.0 else children
            values = [0.5]
        elif split["numCategories"] >= 0:
            raise ValueError("only continuous and two-way category splits are supported")
        low, high, share = path.get(slot, (-np.inf, np.inf, 1.0))
        for child, ends in zip(children, ((low, min(high, values[0])), (max(low, values[0]), high))):
            open_nodes.append((child, {**path, slot: (*ends, share * child["rawCount"] / node["rawCount"])}))
    return leaves


def tree_explainer(spark: SparkSession, stage_path: str, weights: list[float], slots: list[str]) -> Explainer:
    """Explainer of a saved boosted-tree classifier stage at ``stage_path``."""
    rows = spark.read.parquet(f"{stage_path.rstrip('/')}/data").select("treeID", "nodeData").collect()
    trees: dict[int, dict[int, dict]] = {}
    for r in rows:
        trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"].asDict(recursive=True)
    leaves = [leaf for number in sorted(trees) for leaf in tree_leaves(trees[number], 2.0 * weights[number])]
    sources, index = _sources(slots)
    return Explainer(sources, index, float(sum(leaf.value * leaf.share.prod() for leaf in leaves)), leaves=leaves)


def explain(
    df: DataFrame, explainer: Explainer, key: str, features_col: str = "features", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``key``, the ``keep`` columns, ``base_value`` and ``attributions`` for
    every row of ``df``.

    ``attributions`` lists ``(feature, impact)`` for each source feature of
    the model, in the model's feature order. Kept columns ride along in the
    same batches, so callers need no join back to ``df``.
    """
    names = explainer.sources
    carried = [key, *[c for c in keep if c != key]]
    vectors = df.select(*[F.col(c) for c in carried], vector_to_array(F.col(features_col)).alias("_x"))
    schema = T.StructType([*[df.schema[c] for c in carried], T.StructField("_impacts", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not pdf.empty:
                yield pdf.drop(columns=["_x"]).assign(_impacts=list(explainer.impacts(np.vstack(pdf["_x"].to_numpy()).astype(float))))

    impacts = vectors.mapInPandas(run, schema)
    pairs = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("_impacts").alias("impact"))
    return impacts.select(
        *carried,
        F.lit(float(explainer.base_value)).alias("base_value"),
        F.transform(pairs, lambda p: F.struct(p["feature"].alias("feature"), p["impact"].alias("impact"))).alias("attributions"),
    )


def drivers(df: DataFrame, model: GBTClassificationModel | LogisticRegressionModel, explainer: Explainer, features_col: str = "features") -> DataFrame:
    """What drives the predictions for the rows of ``df``, which ``model`` has
    transformed: one row per source feature with its mean impact and mean
    absolute impact. Rows are counted and averaged in the tasks; only one row
    per task and feature is shuffled. Without rows, means are null.
    """
    rows = df.withColumn("_log_odds", log_odds(model))
    each = explain(rows, explainer, "_log_odds", features_col).select("_log_odds", F.explode("attributions").alias("a"))
    impact = F.col("a.impact")
    means = each.groupBy(F.col("a.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(impact).alias("mean_impact"), F.avg(F.abs(impact)).alias("mean_abs_impact"), F.avg("_log_odds").alias("mean_log_odds")
    )
    names = df.sparkSession.createDataFrame([(name,) for name in explainer.sources], "feature string")
    return names.join(means, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_impact", "mean_abs_impact", F.lit(explainer.base_value).alias("base_value"), "mean_log_odds"
    )


def top_features(attributions: Column, k: int) -> Column:
    """The ``k`` entries of largest absolute impact, ties by feature name."""
    ordered = F.array_sort(
        attributions,
        lambda a, b: F.when(F.abs(a["impact"]) > F.abs(b["impact"]), -1)
        .when(F.abs(a["impact"]) < F.abs(b["impact"]), 1)
        .when(a["feature"] < b["feature"], -1)
        .when(a["feature"] > b["feature"], 1)
        .otherwise(0),
    )
    return F.slice(ordered, 1, int(k))
