"""CSV exports read in blocks, whatever their texts hold."""

from __future__ import annotations

import csv
import random

import pytest

from revrisk.sources.exports import load_exports

COLUMNS = ["order_id", "review_comment_message", "review_score", "review_id", "review_creation_date", "extra"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_texts_survive_blocks_of_any_size(spark, tmp_path, line_end):
    draw = random.Random(9)
    # Made-up comments with everything that could be taken for the end of a field, row or block.
    bits = ["\n", "\r\n", '"', '""', ",", " ", "á", "🙂", "text", "\t", "'", "\\", "#", '",\n"']
    rows = [(f"{i:05}", "".join(draw.choices(bits, k=draw.randint(0, 30))), 2**62 + i if i % 7 else None, " r ", None if i % 3 else "2018-01-01", "NA") for i in range(400)]
    rows[200] = ("long", "line\n" * 3000, 5, "r", None, None)
    path = tmp_path / "any name.csv"
    with path.open("w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=line_end)
        writer.writerow(COLUMNS)
        writer.writerows(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", "5k", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            table = load_exports(spark, {"order_reviews": str(path)})["order_reviews"]
            assert dict(table.dtypes)["review_score"] == "bigint"
            found = sorted(tuple(r) for r in table.select(*COLUMNS).collect())
            assert found == sorted((o, m or None, s, r, d, None) for o, m, s, r, d, _ in rows)
            assert size != "5k" or spark.read.text(str(path)).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_of_one_line_each(spark, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_text('seller_zip_code_prefix,seller_id,note\n01234,s1,"a, ""b"""\n,s2, x \n')
    table = load_exports(spark, {"sellers": str(path)})["sellers"]
    assert table.columns == ["seller_id", "seller_zip_code_prefix", "note"]
    assert sorted(tuple(r) for r in table.collect()) == [("s1", "01234", 'a, "b"'), ("s2", None, " x ")]


def test_a_missing_export_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sellers.*gone.csv"):
        load_exports(spark, {"sellers": str(tmp_path / "gone.csv")})
