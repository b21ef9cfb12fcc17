"""Deal documents into shards of nearly equal bytes by sampled splitters.

Documents are ordered by (key, doc_id), where the key hashes the text, so
that equal texts lie side by side. A sample in which a document's chance
grows with its size gives splitters that cut the order into many small
ranges of about equal bytes; ranges that come out overfull are cut again by a
denser sample of their own. Exact range totals then decide which consecutive
ranges make up each shard.

A splitter falls between two keys and keeps equal texts together, except for
a text with so many copies that the sample drew several: those are cut by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.llm.text import read_documents
from revrisk.sources.sinks import stored_copy

SMALLEST = -(2**63)


def sized_keys(docs: DataFrame) -> DataFrame:
    """Key, size (UTF-8 bytes and one more) and CRC-32 of every text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.xxhash64(text).alias("key"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def sampled_splitters(keyed: DataFrame, step: float, seed: int) -> list[tuple[int, int]]:
    """Range starts from a sample with one draw for about every ``step`` bytes.

    The expected number of rows that reach the driver is total bytes over
    ``step``, which the caller fixes.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "key", F.lit(seed)), 11) / F.lit(float(2**53))
    drawn: dict[int, list[int]] = {}
    for r in keyed.where(draw < F.col("size") / F.lit(step)).select("key", "doc_id").collect():
        drawn.setdefault(r["key"], []).append(r["doc_id"])
    return [(key, doc_id) for key, ids in drawn.items() for doc_id in ([SMALLEST, *sorted(set(ids))] if len(ids) > 1 else [SMALLEST])]


def with_range(keyed: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """``keyed`` with the number of the range that holds each row."""

    def as_bytes(key: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        """Pairs as 16 bytes that sort as the pairs do."""
        pairs = np.bitwise_xor(np.stack([key, doc_id], 1).astype(np.int64), np.int64(SMALLEST))
        return pairs.astype(">i8").view("S16").ravel()

    starts = as_bytes(*np.array(sorted(splitters), dtype=np.int64).reshape(-1, 2).T)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(range=np.searchsorted(starts, as_bytes(batch["key"].to_numpy(), batch["doc_id"].to_numpy()), side="right"))

    return keyed.mapInPandas(number, "doc_id bigint, key bigint, size bigint, text_crc32 bigint, range bigint")


def range_totals(ranged: DataFrame) -> list[tuple[int, int, int]]:
    """(range, bytes, rows) in order; as many as there are splitters."""
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    return sorted((r["range"], r["bytes"], r["rows"]) for r in totals)


def shard_by_bytes(docs: DataFrame, shards: int = 8, ranges_per_shard: int = 256, seed: int = 29) -> DataFrame:
    """Shard and position of every document.

    Returns doc_id, size, text_crc32, shard (0 to ``shards`` - 1) and slot,
    which counts from 0 without gaps within a shard. Null text has no bytes
    and size 1. Rows that repeat an id get slots of their own. An empty table
    gives an empty result; extra columns are ignored.
    """
    spark = docs.sparkSession
    keyed = stored_copy(spark, sized_keys(docs), "shard-keys")
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    step = max(total / (shards * ranges_per_shard), 1.0)
    splitters = sampled_splitters(keyed, step, seed)
    ranged = with_range(keyed, splitters)
    totals = range_totals(ranged)
    overfull = [r for r, size, rows in totals if size > 8 * step and rows > 1]
    if overfull:
        splitters += sampled_splitters(ranged.where(F.col("range").isin(overfull)), step / 8, seed + 1)
        ranged = with_range(keyed, sorted(set(splitters)))
        totals = range_totals(ranged)
    placed, taken, filled = [], 0, [0] * shards
    for number, size, rows in totals:
        shard = min(int((taken + size / 2) * shards / total), shards - 1)
        placed.append((number, shard, filled[shard]))
        taken, filled[shard] = taken + size, filled[shard] + rows
    places = spark.createDataFrame(placed, "range bigint, shard int, first_slot bigint")
    within = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    # One row per range, a number that the parameters fix.
    return ranged.withColumn("within", within).join(F.broadcast(places), "range").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within")).alias("slot")
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = shard_by_bytes(read_documents(spark, data_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
