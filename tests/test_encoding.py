"""Category target encoding against a direct count over built rows."""

from __future__ import annotations

import datetime as dt
import random

from revrisk.functions.bands import TRAIN_END
from revrisk.plans import features
from revrisk.plans.features import category_target_encoding


def test_target_encoding_matches_direct_count(spark):
    rng = random.Random(9)
    base = dt.datetime(2018, 4, 1)
    modeling, reviews = [], []
    for i in range(160):
        purchase = base + dt.timedelta(hours=rng.randrange(0, 24 * 150))
        category = rng.choice(["toys", "toys", "toys", "garden", "auto", None])
        score = None if i % 29 == 0 else rng.randint(1, 5)
        target = 1 if score is not None and score <= 2 else 0
        modeling.append((f"o{i}", category, purchase, score, target))
        created = (purchase + dt.timedelta(days=rng.randrange(2, 40))).replace(hour=0, minute=0, second=0)
        reviews.append((f"r{i}", f"o{i}", score, created.strftime("%Y-%m-%d %H:%M:%S")))
    m_df = spark.createDataFrame(
        modeling, "order_id string, product_category_english string, order_purchase_timestamp timestamp_ntz, review_score bigint, target int"
    )
    r_df = spark.createDataFrame(reviews, "review_id string, order_id string, review_score bigint, review_creation_date string")
    got = {r["order_id"]: r["target_encoding"] for r in category_target_encoding(m_df, r_df, m=5.0).collect()}

    created = {r[1]: dt.datetime.strptime(r[3], "%Y-%m-%d %H:%M:%S") for r in reviews}
    counted = [(o, c, t, created[o]) for o, c, p, s, t in modeling if p < TRAIN_END and s is not None]
    for order_id, category, purchase, _, _ in modeling:
        cutoff = min(purchase, TRAIN_END)
        seen = [(c, t) for _, c, t, ts in counted if ts < cutoff]
        if not seen:
            assert got[order_id] is None
            continue
        prior = sum(t for _, t in seen) / len(seen)
        mine = [t for c, t in seen if c == category and category is not None]
        want = (sum(mine) + 5.0 * prior) / (len(mine) + 5.0)
        assert abs(got[order_id] - want) < 1e-12, order_id


def test_reviews_of_a_day_are_totalled_once(spark, monkeypatch):
    """Odd rows, too: an order twice, no category, an empty one, no review date, no purchase time."""
    day = dt.datetime(2018, 3, 1)
    rows = [(f"o{i % 11}", ["toys", "", None][i % 3], day, 1 + i % 4, int(i % 4 < 2)) for i in range(12)]
    late = [("late", "toys", dt.datetime(2018, 9, 1), 5, 0), ("same day", "toys", dt.datetime(2018, 3, 9), 5, 0), ("never", "toys", None, 1, 1), ("undated", "toys", day, 1, 1)]
    modeling = spark.createDataFrame(
        rows + late, "order_id string, product_category_english string, order_purchase_timestamp timestamp_ntz, review_score bigint, target int"
    )
    reviews = spark.createDataFrame([(f"r{i}", f"o{i}", 1, "2018-03-09 00:00:00") for i in range(11)], "review_id string, order_id string, review_score bigint, review_creation_date string")
    totals, sums_before = [], features.sums_before
    monkeypatch.setattr(features, "sums_before", lambda events, *rest: totals.append(events) or sums_before(events, *rest))
    got = sorted((r["order_id"], r["target_encoding"]) for r in category_target_encoding(modeling, reviews, m=2.0).collect())

    assert sorted((r["product_category_english"] or "-", r["n"], r["pos"]) for r in totals[0].collect()) == [("-", 4.0, 2.0), ("-", 4.0, 2.0), ("toys", 4.0, 2.0)]
    assert got == sorted([(r[0], None) for r in rows] + [("late", 0.5), ("never", None), ("same day", None), ("undated", None)])
