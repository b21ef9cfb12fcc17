"""Exact duplicates by an extendible-hash index kept in shared files.

Texts that are equal after lower-casing A-Z form a group, of which the row
with the largest id stays. The index maps a 64-bit hash of the text to its
group. Its directory starts with one bucket and doubles while a bucket holds
more than ``capacity`` hashes; only overfull buckets split, so a bucket is
named by as many leading hash bits as it needed. Texts are then dealt to the
buckets, where those of one hash are compared byte by byte and chained if they
differ. Buckets are written as folders in the shared file system, each by the
tasks that own its key range; documents find their group through the
directory.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import ascii_lower, read_documents, screened
from revrisk.session import scratch_path
from revrisk.sources.sinks import stored_copy

# Doublings for which one pass over the keys counts the buckets.
DOUBLINGS = 10


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key, as a number."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("bigint")


def build_directory(keys: DataFrame, capacity: int = 200_000) -> list[tuple[int, int]]:
    """Buckets as (depth, leading bits) from a column ``key`` of distinct hashes.

    Keys are counted by the bits of several doublings at once, and again only
    where buckets are still overfull; the driver gets a few counts per bucket.
    """
    settled: list[tuple[int, int]] = []
    overfull, depth = [0], 0
    while overfull:
        reach = min(depth + DOUBLINGS, 63)
        found = keys.where(leading_bits(F.col("key"), depth).isin(overfull)).groupBy(leading_bits(F.col("key"), reach).alias("at")).agg(F.count("*").alias("n"))
        held: Counter[tuple[int, int]] = Counter()
        for r in found.collect():
            held.update({(d, r["at"] >> (reach - d)): r["n"] for d in range(depth, reach + 1)})
        waiting, overfull = [(depth, b) for b in overfull], []
        while waiting:
            d, bits = waiting.pop()
            if held[d, bits] <= capacity:
                settled.append((d, bits))
            elif d < reach:
                waiting += [(d + 1, 2 * bits), (d + 1, 2 * bits + 1)]
            else:
                overfull.append(bits)
        depth = reach
    return settled


def with_bucket(rows: DataFrame, directory: list[tuple[int, int]]) -> DataFrame:
    """``rows`` with the name of the ``bucket`` that holds their ``key``.

    The directory has an entry for each value of as many leading bits as the
    deepest bucket has; shallower buckets have several.
    """
    depth = max(d for d, _ in directory)
    entries = [(at, f"b{bits:0{d}b}" if d else "b") for d, bits in directory for at in range(bits << (depth - d), (bits + 1) << (depth - d))]
    table = rows.sparkSession.createDataFrame(entries, "entry bigint, bucket string")
    return rows.join(table, leading_bits(F.col("key"), depth) == table["entry"]).drop("entry")


def hashed(docs: DataFrame) -> DataFrame:
    """doc_id with its normalised text, the index key and the text's SHA-256."""
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.select("doc_id", text.alias("norm")).select("doc_id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("text_sha256"), "norm")


def write_index(docs: DataFrame, entries: DataFrame, path: str, capacity: int = 200_000) -> list[tuple[int, int]]:
    """Write the index of ``docs`` under ``path`` and return its directory.

    It has one row per distinct text: key, text_sha256, keep_id, group_size
    and bucket. ``entries`` holds the documents' hashes. Texts whose hash
    occurs once have nothing to be compared with and stay where they are.
    Copies are merged before any text moves, so a text that fills a third of
    the table costs one row per task.
    """
    keys = stored_copy(docs.sparkSession, entries.groupBy("key").agg(F.count("*").alias("n")), "dedup-keys")
    directory = build_directory(keys, capacity)
    repeated = keys.where(F.col("n") > 1)
    possible, _ = screened(hashed(docs), F.col("key"), repeated, F.col("key"))
    _, single = screened(entries, F.col("key"), repeated, F.col("key"))
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    compared = with_bucket(possible, directory).groupBy("bucket", "key", "text_sha256", "norm").agg(*group).drop("norm")
    alone = with_bucket(single, directory).select("bucket", "key", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    owned = compared.union(alone).repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "text_sha256")
    owned.write.partitionBy("bucket").parquet(path)
    return directory


def exact_duplicates(docs: DataFrame, capacity: int = 200_000) -> DataFrame:
    """One row per document: the id its group keeps, the group's size and
    whether this row stays.

    Null text counts as empty, so null and empty texts are one group. Rows
    that repeat an id as well as a text all count and are marked alike. An
    empty table gives an empty result; extra columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "dedup-index")
    entries = stored_copy(spark, hashed(docs).drop("norm"), "dedup-entries")
    directory = write_index(docs, entries, path, capacity)
    index = spark.read.schema("key bigint, text_sha256 string, keep_id bigint, group_size bigint, bucket string").parquet(path)
    found = with_bucket(entries, directory).join(index, ["bucket", "key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate group of every document."""
    return exact_duplicates(read_documents(spark, data_dir))
