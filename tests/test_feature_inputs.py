"""Features are built from few columns, once, and equal those of the whole modeling table."""

import pytest
from pyspark.sql import functions as F

from revrisk.operators.rollups import distinct_rows
from revrisk.plans import features, training
from revrisk.plans.features import compact_inputs, feature_sources, feature_table, rows_with_history
from revrisk.plans.modeling import build_modeling_table, parse_order_times


ROWS = {
    "market_orders": ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date", [
        ("o1", "c1", "delivered", "2017-03-01 10:00:00", None, "2017-03-02 00:00:00", "2017-03-09 00:00:00", "2017-03-08 00:00:00"),
        ("o1", "c1", "delivered", "2017-03-01 10:00:00", None, "2017-03-02 00:00:00", "2017-03-09 00:00:00", "2017-03-08 00:00:00"),
        ("o2", "c2", "delivered", "2017-04-01 09:00:00", None, None, None, "2017-04-11 00:00:00"),
        ("o3", "c3", "shipped", "2018-08-01 09:30:00", None, None, None, "2018-08-20 00:00:00"),
        ("o4", "c4", "created", "unreadable", None, None, None, "2018-08-20 00:00:00"),
    ]),
    "order_items": ("order_id, order_item_id bigint, product_id, seller_id, shipping_limit_date, price double, freight_value double", [
        ("o1", 1, None, "s1", None, 5.0, 1.0),
        ("o1", 2, "p1", "s1", None, 7.5, 1.0),
        ("o2", 1, "p2", "s1", None, 20.0, 2.5),
        ("o2", 1, "p2", "s1", None, 20.0, 2.5),
        ("o3", 1, "p1", "s1", None, 8.0, 1.5),
    ]),
    "order_reviews": ("review_id, order_id, review_score bigint, review_creation_date", [
        ("r1", "o1", 5, "2017-03-10 00:00:00"),
        ("r2", "o1", 1, "2017-03-20 00:00:00"),
        ("r3", "o2", 4, "2017-04-12 00:00:00"),
        ("r4", "o3", 2, None),
        ("r5", "o4", None, "2018-08-21 00:00:00"),
    ]),
    "order_payments": ("order_id, payment_sequential bigint, payment_type, payment_installments bigint, payment_value double", [("o1", 1, "boleto", 1, 14.5), ("o2", 1, "credit_card", 3, 22.5)]),
    "customers": ("customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state", [("c1", "u1", "100", "a", "SP"), ("c2", "u2", "200", "b", "RJ"), ("c3", "u1", "100", "a", "SP")]),
    "sellers": ("seller_id, seller_zip_code_prefix, seller_city, seller_state", [("s1", "200", "b", "RJ")]),
    "products": ("product_id, product_category_name, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double", [("p1", "livros", 300.0, 1.0, 1.0, 1.0), ("p2", None, None, 1.0, 1.0, 1.0)]),
    "category_translation": ("product_category_name, product_category_name_english", [("livros", "books")]),
    "geolocation": ("geolocation_zip_code_prefix, geolocation_lat double, geolocation_lng double", [("100", -23.0, -46.0), ("200", -22.0, -43.0)]),
}


@pytest.fixture
def tables(spark):
    """A few orders with repeated rows, revised reviews and missing values."""
    typed = {name: (", ".join(c if " " in c else f"{c} string" for c in columns.split(", ")), rows) for name, (columns, rows) in ROWS.items()}
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in typed.items()}


def rounded(table):
    """Rows as sorted texts; sums of doubles may differ in their last bits."""
    cols = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in sorted(table.dtypes)]
    return sorted(str(tuple(r)) for r in table.select(cols).collect())


def test_features_from_sources_equal_those_from_the_modeling_table(tables):
    sources = feature_sources(tables)
    assert not {"customer_id", "product_id", "customer_city", "order_status"} & set(sources.columns)
    assert rounded(feature_table(sources, tables)) == rounded(feature_table(build_modeling_table(tables), tables))


def test_history_and_price_of_each_order(tables):
    rows = {r["order_id"]: r for r in feature_table(feature_sources(tables), tables).collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o4"]
    assert [rows[o]["product_price"] for o in sorted(rows)] == [7.5, 20.0, 8.0, None]
    assert [rows[o]["seller_order_volume"] for o in sorted(rows)] == [0, 1, 2, 0]
    assert [rows[o]["seller_avg_rating"] for o in sorted(rows)] == [None, 1.0, 2.5, None]
    assert [rows[o]["seller_tenure_days"] for o in sorted(rows)] == [None, 31, 518, None]


def test_history_rows_are_built_once(spark, tables, monkeypatch):
    built = []
    monkeypatch.setattr(features, "stored_copy", lambda spark, rows, name: built.append((name, rows.columns)) or rows)
    rows = rows_with_history(spark, tables, "target")
    assert built[0] == ("history-rows", ["order_id", "seller_id", "order_purchase_timestamp", "target"])
    assert {r["order_id"]: r["seller_order_volume"] for r in rows.collect()} == {"o1": 0, "o2": 1, "o3": 2, "o4": 0}


def test_training_takes_the_given_features(spark, monkeypatch, tmp_path):
    given, used = spark.range(1), []
    monkeypatch.setattr(training, "stored_features", lambda *_: pytest.fail("features were built again"))
    monkeypatch.setattr(training, "train_run", lambda spark, features, kind, root: used.append(features))
    with pytest.raises(RuntimeError, match="nothing to select"):
        training.best_model_path(spark, {}, str(tmp_path / "registry"), given)
    assert used == [given, given]


def test_rows_differing_in_other_columns_count_apart(spark):
    rows = spark.createDataFrame([("o1", 1, "a", None), ("o1", 1, None, "a"), ("o1", 1, None, "a"), ("o2", 2, "b", "b")], "id string, n int, x string, y string")
    kept = distinct_rows(rows, "id", ("id", "n"))
    assert kept.columns == ["id", "n"]
    assert sorted(tuple(r) for r in kept.collect()) == [("o1", 1), ("o1", 1), ("o2", 2)]


def test_stored_features_are_built_with_short_ids(spark, tables, monkeypatch):
    hexed = {name: table.withColumns({c: F.md5(c) for c in training.ID_COLUMNS if c in table.columns}) for name, table in tables.items()}
    seen = []
    monkeypatch.setattr(training, "feature_sources", lambda short: seen.append(short["market_orders"]) or feature_sources(short))
    stored = training.stored_features(spark, hexed)
    assert {r[0] for r in seen[0].select(F.octet_length("customer_id")).collect()} == {17}
    assert rounded(stored) == rounded(feature_table(feature_sources(hexed), hexed))


def test_texts_read_alike_still_count_apart(spark):
    rows = spark.createDataFrame([("o1", "2017-01-01 00:00:00"), ("o1", "2017-01-01T00:00:00"), ("o1", "2017-01-01T00:00:00")], "order_id string, order_purchase_timestamp string")
    kept = distinct_rows(rows, "order_id", rows.columns, parse_order_times)
    assert [(r[0], r[1].year) for r in kept.collect()] == [("o1", 2017)] * 2


def test_geolocation_is_reduced_to_one_point_per_zip(spark, tables):
    points = spark.createDataFrame([("0100", -23.0, -46.0), ("100", -25.0, None), ("none", 1.0, 1.0)], tables["geolocation"].schema)
    small = compact_inputs(spark, tables | {"geolocation": points})["geolocation"]
    assert [tuple(r) for r in small.collect()] == [(100, -24.0, -46.0)]


def test_training_reads_the_given_seller_events(spark, monkeypatch, tmp_path):
    given, read = spark.range(1), []
    monkeypatch.setattr(training, "stored_features", lambda spark, tables, events: read.append(events) or events)
    monkeypatch.setattr(training, "train_run", lambda *_: None)
    with pytest.raises(RuntimeError, match="nothing to select"):
        training.best_model_path(spark, {}, str(tmp_path / "registry"), events=given)
    assert read == [given]


def test_wide_orders_are_not_shuffled_by_zip(tables, capsys):
    build_modeling_table(tables).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(product_id" in plan
    assert "hashpartitioning(customer_zip" not in plan
    assert "hashpartitioning(seller_zip" not in plan
