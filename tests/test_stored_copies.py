"""Intermediate tables: written once, read back, and deleted only if made here."""

import pytest

from revrisk.session import path_exists
from revrisk.sources.sinks import SHUFFLE_CLEANUP, discard, stored_copy


def test_discard_deletes_only_stored_copies(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(5).write.parquet(given)
    table = spark.read.parquet(given)
    copy = stored_copy(spark, table.repartition(2, "id"), "test-copy")
    folder = copy.inputFiles()[0].rsplit("/", 1)[0]
    assert sorted(r.id for r in copy.collect()) == [0, 1, 2, 3, 4]
    discard(copy, table)
    assert not path_exists(spark, folder)
    assert table.count() == 5


def test_shuffle_cleanup_setting_is_restored(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        stored_copy(spark, spark.range(3).selectExpr("1 div (id - id) as x"), "test-failing")
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == before


def test_frame_can_be_read_again_after_its_copy(spark):
    counted = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    copy = stored_copy(spark, counted, "test-again")
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, copy.collect()))
