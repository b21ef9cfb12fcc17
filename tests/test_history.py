"""Point-in-time seller history against a brute-force count over built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from revrisk.operators.asof import first_purchases, history_at, seller_events, seller_first_purchase
from revrisk.operators.snapshots import SellerHistory


def _fmt(t: dt.datetime | None) -> str | None:
    return None if t is None else t.strftime("%Y-%m-%d %H:%M:%S")


def _build(seed: int = 7):
    rng = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    orders, items, reviews = [], [], []
    for i in range(120):
        oid = f"o{i}"
        seller = rng.choice(["s0", "s0", "s0", "s1", "s2"])  # s0 is the hot seller
        purchase = base + dt.timedelta(hours=rng.randrange(0, 24 * 40))
        estimated = (purchase + dt.timedelta(days=10)).replace(hour=0, minute=0, second=0)
        delivered = None if i % 9 == 0 else purchase + dt.timedelta(days=rng.randrange(3, 15), hours=rng.randrange(24))
        orders.append((oid, f"c{i}", "delivered", _fmt(purchase), None, None, _fmt(delivered), _fmt(estimated)))
        items.append((oid, 1, f"p{i % 7}", seller, _fmt(purchase), 10.0, 1.0))
        if i % 5 == 0:
            items.append((oid, 1, f"p{i % 7}", seller, _fmt(purchase), 10.0, 1.0))  # an exact repeat
        if i % 11 != 0:
            created = (delivered or estimated) + dt.timedelta(days=1)
            created = created.replace(hour=0, minute=0, second=0)
            reviews.append((f"r{i}", oid, rng.randint(1, 5), _fmt(created)))
            if i % 13 == 0:
                reviews.append((f"r{i}b", oid, rng.randint(1, 5), _fmt(created + dt.timedelta(days=3))))
    # Probes at purchase instants (events at the same instant are excluded)
    # and at odd times.
    probes = [(f"q{j}", rng.choice(["s0", "s1", "s2", "s9", ""]), base + dt.timedelta(hours=rng.randrange(0, 24 * 60))) for j in range(60)]
    probes += [(f"o{k}", items[k][3], dt.datetime.strptime(orders[k][3], "%Y-%m-%d %H:%M:%S")) for k in range(0, 120, 10)]
    return orders, items, reviews, probes


def parse(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def _brute(orders, items, reviews, probes):
    seller_of = {}
    for it in items:
        seller_of.setdefault(it[0], set()).add(it[3])
    out = {}
    for pid, seller, cutoff in probes:
        mine = [o for o in orders if seller in seller_of.get(o[0], ())]
        volume = sum(1 for o in mine if parse(o[3]) < cutoff)
        done = [o for o in mine if o[6] and parse(o[6]) < cutoff]
        late = sum(1 for o in done if parse(o[6]).date() > parse(o[7]).date())
        scores = []
        for o in mine:
            revs = sorted((parse(r[3]), r[0], r[2]) for r in reviews if r[1] == o[0] and parse(r[3]) < cutoff)
            if revs:
                scores.append(revs[-1][2])
        firsts = [parse(o[3]) for o in mine]
        tenure = (cutoff.date() - min(firsts).date()).days if firsts and min(firsts) < cutoff else None
        out[pid] = (
            volume if seller else 0,
            (sum(scores) / len(scores)) if scores and seller else None,
            (late / len(done)) if done and seller else None,
            tenure if seller else None,
        )
    return out


def _tables(spark, orders, items, reviews):
    o = spark.createDataFrame(
        orders,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    i = spark.createDataFrame(
        items,
        "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date string, price double, freight_value double",
    )
    return o, i, spark.createDataFrame(reviews, "review_id string, order_id string, review_score bigint, review_creation_date string")


def _check(rows, key, want):
    got = {row[key]: (row["seller_order_volume"], row["seller_avg_rating"], row["seller_late_delivery_rate"], row["seller_tenure_days"]) for row in rows}
    assert set(got) == set(want)
    for probe, (vol, avg, late, tenure) in want.items():
        g = got[probe]
        assert g[0] == vol, probe
        assert (g[1] is None and avg is None) or abs(g[1] - avg) < 1e-9, probe
        assert (g[2] is None and late is None) or abs(g[2] - late) < 1e-9, probe
        assert g[3] == tenure, probe


def test_history_matches_brute_force(spark):
    orders, items, reviews, probes = _build()
    o, i, r = _tables(spark, orders, items, reviews)
    p = spark.createDataFrame(probes, "pid string, seller_id string, cutoff timestamp_ntz")
    rows = history_at(seller_events(o, i, r), seller_first_purchase(o, i), p, "pid", bucket_seconds=86400).collect()
    _check(rows, "pid", _brute(orders, items, reviews, probes))


def test_history_of_most_sellers_shuffles_each_row_once(spark, capsys):
    orders, items, reviews, probes = _build()
    events = seller_events(*_tables(spark, orders, items, reviews))
    events.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3  # orders, items and reviews
    p = spark.createDataFrame(probes, "pid string, seller_id string, cutoff timestamp_ntz")
    rows = history_at(events, first_purchases(events), p, "pid", bucket_seconds=86400, few_keys=False).collect()
    _check(rows, "pid", _brute(orders, items, reviews, probes))


def test_snapshots_and_later_events_match_brute_force(spark, tmp_path):
    orders, items, reviews, probes = _build()
    midnight = dt.datetime(2018, 2, 1)
    # Requests at a refresh time and one microsecond around it, too.
    probes = [p for p in probes if p[1]] + [(f"m{k}", "s0", midnight + dt.timedelta(microseconds=k)) for k in (-1, 0, 1)]
    requests = spark.createDataFrame(probes, "request_id string, seller_id string, received_at timestamp_ntz")
    for days in (1, 7):
        period = dt.timedelta(days=days)
        history = SellerHistory(spark, str(tmp_path / f"history{days}"), period)
        history.add_events(seller_events(*_tables(spark, orders, items, reviews)))
        # Late requests come first, so that some snapshots are made between others.
        late = F.col("received_at") > F.lit(midnight)
        for part in (requests.where(late), requests):
            asked = {r["request_id"] for r in part.collect()}
            refreshed = history.at_refresh(part).collect()
            as_of = {p: t - (t - dt.datetime(1970, 1, 1)) % period for p, _, t in probes if p in asked}
            assert {r["request_id"]: r["snapshot_as_of"] for r in refreshed} == as_of
            _check(refreshed, "request_id", _brute(orders, items, reviews, [(p, s, as_of[p]) for p, s, _ in probes if p in asked]))
            _check(history.at_receipt(part).collect(), "request_id", _brute(orders, items, reviews, [p for p in probes if p[0] in asked]))
