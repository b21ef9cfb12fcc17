"""Request parsing and validation on made-up request bodies."""

from __future__ import annotations

import datetime as dt

from revrisk.plans.scoring import parse_requests, request_error_summary, stand_in_risk

T0 = dt.datetime(2018, 9, 10, 12, 0)
GOOD = '{"order_value": 100.5, "freight_value": 20, "num_items": 2, "payment_type": " boleto ", "seller_id": "s1", "product_category": "toys", "customer_state": " sp "}'

# Bodies are made up for the test: valid, malformed and each kind of bad field.
BODIES = [
    (1, GOOD, None),
    (2, GOOD, None),  # replayed below
    (3, '{"order_value": 1', "malformed_json"),
    (4, "[1, 2]", "malformed_json"),
    (5, GOOD.replace('"order_value": 100.5', '"order_value": "100,5"'), "bad_type:order_value"),
    (6, GOOD.replace('"num_items": 2', '"num_items": -1'), "negative:num_items"),
    (7, GOOD.replace('"num_items": 2', '"num_items": 2.5'), "bad_type:num_items"),
    (8, GOOD.replace('"seller_id": "s1", ', ""), "missing:seller_id"),
    (9, GOOD.replace('" boleto "', "null"), "missing:payment_type"),
    (10, GOOD.replace('" boleto "', '"   "'), "missing:payment_type"),
    (11, GOOD.replace("}", ', "extra": 1}'), None),
    (12, GOOD.replace('"freight_value": 20', '"freight_value": -0.5').replace('"num_items": 2', '"num_items": "x"'), "negative:freight_value"),
    (13, GOOD.replace('"seller_id": "s1"', '"seller_id": "unknown-seller"'), None),
    (14, GOOD.replace('"customer_state": " sp "', '"customer_state": 35'), "bad_type:customer_state"),
]


def _requests(spark):
    rows = [(rid, T0 + dt.timedelta(minutes=rid), body) for rid, body, _ in BODIES]
    rows.append((2, T0 + dt.timedelta(minutes=2), GOOD))
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")


def test_parse_requests(spark):
    parsed = {r["request_id"]: r for r in parse_requests(_requests(spark)).collect()}
    assert sorted(parsed) == [rid for rid, _, _ in BODIES]
    for rid, _, error in BODIES:
        assert parsed[rid]["error"] == error, rid
    ok = parsed[1]
    assert (ok["order_value"], ok["freight_value"], ok["num_items"]) == (100.5, 20.0, 2)
    assert (ok["payment_type"], ok["customer_state"]) == ("boleto", "SP")
    bad = parsed[5]
    assert bad["order_value"] is None and bad["freight_value"] == 20.0


def test_white_space_of_any_kind_is_trimmed(spark):
    # Made-up padding: tabs, line breaks and a no-break space.
    bodies = [(1, GOOD.replace('" boleto "', '"\\t"')), (2, GOOD.replace('"s1"', '"\\n s1\\t\\r\\n"')), (3, GOOD.replace('" sp "', '"\\u00a0s p\\t"'))]
    df = spark.createDataFrame([(i, T0, b) for i, b in bodies], "request_id bigint, received_at timestamp_ntz, body string")
    out = {r["request_id"]: r for r in parse_requests(df).collect()}
    assert out[1]["error"] == "missing:payment_type"
    assert out[2]["error"] is None and out[2]["seller_id"] == "s1"
    assert out[3]["customer_state"] == "S P"


def test_request_error_summary(spark):
    sellers = spark.createDataFrame([("s1",)], "seller_id string")
    summary = {r["error"]: r for r in request_error_summary(parse_requests(_requests(spark)), sellers).collect()}
    assert summary[None]["n_requests"] == 4
    assert summary[None]["n_unknown_seller"] == 1
    assert summary["missing:seller_id"]["n_unknown_seller"] == 0
    assert sum(r["n_requests"] for r in summary.values()) == len(BODIES)
    assert abs(sum(r["share"] for r in summary.values()) - 1.0) < 1e-12


def test_stand_in_risk_bands(spark):
    bodies = [
        (1, GOOD.replace("100.5", "70").replace('"freight_value": 20', '"freight_value": 30'), "medium"),
        (2, GOOD.replace("100.5", "40").replace('"freight_value": 20', '"freight_value": 60'), "high"),
        (3, GOOD.replace("100.5", "0").replace('"freight_value": 20', '"freight_value": 0'), None),
        # Amounts far below a cent and far above any price, and shares of exactly 0.3 and 0.6.
        (4, GOOD.replace("100.5", "0.004").replace('"freight_value": 20', '"freight_value": 0.001'), "low"),
        (5, GOOD.replace("100.5", "1e20"), "low"),
        *[(6 + i, GOOD.replace("100.5", repr(7 * c / 100)).replace('"freight_value": 20', f'"freight_value": {3 * c / 100!r}'), "medium") for i, c in enumerate(range(1, 40))],
        *[(50 + i, GOOD.replace("100.5", repr(4 * c / 100)).replace('"freight_value": 20', f'"freight_value": {6 * c / 100!r}'), "high") for i, c in enumerate(range(1, 40))],
    ]
    df = spark.createDataFrame([(i, T0, b) for i, b, _ in bodies], "request_id bigint, received_at timestamp_ntz, body string")
    out = {r["request_id"]: r for r in stand_in_risk(parse_requests(df)).collect()}
    assert out[1]["risk_level"] == "medium" and abs(out[1]["probability"] - 0.3) < 1e-12
    assert out[2]["risk_level"] == "high"
    assert {i: r["risk_level"] for i, r in out.items()} == {i: level for i, _, level in bodies if level}


def test_bodies_are_not_parsed_again_to_band_them(spark, tmp_path, capsys):
    """Made-up requests: one sent twice, others without a value, a body or sense."""
    from revrisk.plans.scoring import risk_level_job

    body = '{"order_value": %s, "freight_value": %s, "num_items": 1, "payment_type": "boleto", "seller_id": "s", "product_category": "toys", "customer_state": "sp"}'
    bodies = [(1, body % (7, 3)), (1, body % (7, 3)), (2, body % (1, 3)), (3, body % (9, 1)), (4, body % (0, 0)), (5, body % ("null", 1)), (6, None), (7, "{"), (8, "[]")]
    requests = spark.createDataFrame(bodies, "request_id bigint, body string").selectExpr("*", "timestamp_ntz'2018-09-01 10:00:00' AS received_at")
    requests.write.parquet(str(tmp_path / "score_requests.parquet"))
    banded = risk_level_job(spark, str(tmp_path))
    assert sorted(map(tuple, banded.collect())) == [(1, 0.3, "medium"), (2, 0.75, "high"), (3, 0.1, "low")]
    banded.explain()
    assert "variant" not in capsys.readouterr().out
