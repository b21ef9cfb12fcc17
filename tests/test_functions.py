"""Column functions on small built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revrisk.functions import day_diff, haversine_km, is_t_form, parse_time_text, risk_level, time_split, value_bucket
from revrisk.functions.ids import full_id, short_id


def test_time_text_parsing(spark):
    rows = [
        ("2018-03-04 10:11:12",),
        ("2018-03-04T10:11:12",),
        ("  2018-03-04 10:11:12 ",),
        ("2018-03-04",),
        ("",),
        ("not-a-date",),
        ("2018-02-30 10:00:00",),
        (None,),
    ]
    out = spark.createDataFrame(rows, "t string").select(parse_time_text("t").alias("p"), is_t_form("t").alias("tf")).collect()
    parsed = [r["p"] for r in out]
    assert parsed[:4] == [dt.datetime(2018, 3, 4, 10, 11, 12)] * 3 + [dt.datetime(2018, 3, 4)]
    assert parsed[4:] == [None] * 4
    assert [r["tf"] for r in out][:3] == [False, True, False]


def test_day_diff_counts_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(day_diff("b", "a").alias("d")).first()["d"] == 1


def test_bands(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.59,), (0.6,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_level(F.col("p"))).collect()] == ["low", "medium", "medium", "high", None]
    values = spark.createDataFrame([(0.0,), (50.0,), (499.99,), (500.0,)], "v double")
    assert [r[0] for r in values.select(value_bucket(F.col("v"))).collect()] == ["0-50", "50-100", "250-500", "500+"]
    times = spark.createDataFrame(
        [(dt.datetime(2018, 6, 30, 23, 59),), (dt.datetime(2018, 7, 1),), (dt.datetime(2018, 9, 1),), (None,)], "t timestamp_ntz"
    )
    assert [r[0] for r in times.select(time_split(F.col("t"))).collect()] == ["train", "validation", "test", None]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (-23.5, -46.6, -23.5, -46.6)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(d[0] - 111.19) < 0.1
    assert d[1] == 0.0


def test_short_ids_stay_apart_and_come_back(spark):
    digits = "0123456789abcdef" * 2
    ids = [digits, digits.upper(), digits[:30], bytes.fromhex("41" * 16).decode(), "41" * 16, "\x01é", "s1", "", None]
    out = spark.createDataFrame([(i,) for i in ids], "id string").select("id", short_id("id").alias("short")).select("id", full_id("short").alias("back"), F.octet_length("short").alias("n"), "short")
    assert out.select("short").distinct().count() == len(ids)
    rows = out.drop("short").collect()
    assert [r["back"] for r in rows] == ids
    assert rows[0]["n"] == 17
