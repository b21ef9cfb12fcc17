"""Row numbers over a whole table, assigned without a window over all rows.

Such a window would run in one task. Instead each partition numbers its own
rows, and a running sum over the per-partition counts (one row per partition)
gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.sources.sinks import stored_copy


def _numbered(dealt: DataFrame, by: tuple[str | Column, ...], number: str) -> DataFrame:
    """``dealt`` numbered from 1 by partition and, within it, ``by``.

    Rows are written once with their partition, so a recomputation after a
    lost executor sees the same assignment.
    """
    frozen = stored_copy(dealt.sparkSession, dealt.withColumn("_part", F.spark_partition_id()), f"numbered-{number}")
    local = frozen.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*by)))
    counts = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_part").withColumn(number, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def ranked(rows: DataFrame, number: str, *by: str | Column) -> DataFrame:
    """``rows`` with their place from 1 in the order ``by``, as bigint. The
    last key should be unique, so that places are fixed and rows with equal
    first keys spread over partitions."""
    return _numbered(rows.repartitionByRange(*by), by, number)


def dense_index(spark: SparkSession, keys: DataFrame, key: str, index: str) -> DataFrame:
    """``key`` and ``index`` (0..n-1) for every distinct non-null key."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return _numbered(distinct, (key,), index).select(key, (F.col(index) - 1).cast("int").alias(index))
