"""Drift, A/B readout, dense ids and the incremental merge against direct
computations."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

from revrisk.operators.indexing import dense_index
from revrisk.plans.experiments import ab_readout, population_stability
from revrisk.plans.modeling import build_modeling_table, modeling_inputs


def _brute_psi(base, current):
    values = sorted(v for v in base if v is not None)
    n = len(values)
    edges = []
    for j in range(1, 10):
        e = next(v for i, v in enumerate(values) if (i + 1) * 10 >= j * n)
        if e not in edges:
            edges.append(e)

    def bin_of(v):
        return -1 if v is None else sum(1 for e in edges if v > e)

    bins = set(map(bin_of, base)) | set(map(bin_of, current))
    total = 0.0
    for b in bins:
        p = max(sum(1 for v in base if bin_of(v) == b) / len(base), 0.0001)
        q = max(sum(1 for v in current if bin_of(v) == b) / len(current), 0.0001)
        total += (q - p) * math.log(q / p)
    return total


def test_psi_matches_direct_computation(spark):
    rng = random.Random(1)
    base = [None if i % 23 == 0 else float(rng.choice([1, 1, 1, 2, 3, 5, 8, 13])) for i in range(400)]
    current = [None if i % 7 == 0 else float(rng.choice([1, 2, 2, 3, 21])) for i in range(150)]
    b = spark.createDataFrame([(v,) for v in base], "x double")
    c = spark.createDataFrame([(v,) for v in current], "x double")
    row = population_stability(b, c, ["x"]).first()
    assert (row["n_base"], row["n_current"]) == (400, 150)
    assert abs(row["psi"] - _brute_psi(base, current)) < 1e-9


def test_ab_readout(spark):
    people = [f"u{i}" for i in range(50)]
    customers = spark.createDataFrame([(f"c{i}", people[i % 50]) for i in range(120)] + [("c0", "u0")], "customer_id string, customer_unique_id string")
    rows = [(f"o{i}", f"c{i % 130}", i % 3 == 0) for i in range(300)]
    modeling = spark.createDataFrame([(o, c, int(t)) for o, c, t in rows], "order_id string, customer_id string, target int")
    got = ab_readout(modeling, customers).first()
    arm = {p: ("treatment" if int(hashlib.md5(p.encode()).hexdigest()[:8], 16) % 2 else "control") for p in people}
    person = {f"c{i}": people[i % 50] for i in range(120)}
    kept = [(arm[person[c]], t) for _, c, t in rows if c in person]
    n_t = sum(1 for a, _ in kept if a == "treatment")
    n_c = len(kept) - n_t
    r_t = sum(t for a, t in kept if a == "treatment") / n_t
    r_c = sum(t for a, t in kept if a == "control") / n_c
    p = sum(t for _, t in kept) / len(kept)
    z = (r_t - r_c) / math.sqrt(p * (1 - p) * (1 / n_t + 1 / n_c))
    assert (got["n_control"], got["n_treatment"]) == (n_c, n_t)
    assert abs(got["diff"] - (r_t - r_c)) < 1e-12 and abs(got["z"] - z) < 1e-9


def test_dense_index_is_a_bijection(spark):
    keys = spark.createDataFrame([(f"k{i % 97}",) for i in range(500)] + [(None,)], "k string").repartition(7)
    got = dense_index(spark, keys, "k", "i").collect()
    assert sorted(r["i"] for r in got) == list(range(97))
    assert len({r["k"] for r in got}) == 97
