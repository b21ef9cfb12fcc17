"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that its predecessor kept. Stages are
functions ``(spark, docs, data_dir) -> DataFrame``; each result is written as
Parquet and read again as the next one's input, so a lost executor or a failed
run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm import line_dedup, mixing, ngram_join, packing, quality_rules
from revrisk.llm.text import read_documents
from revrisk.sources.sinks import stored_copy


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.without_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the multi-line passages that occurred before.

    ``n_chars`` follows the new text. Documents of which nothing is left are
    dropped; those that were empty or null before stay.
    """
    count = "removed_chunks" + "_" * max(map(len, docs.columns))  # longer than any column's name
    cut = line_dedup.remove_repeated_chunks(docs, count=count)
    some_left = cut.where((F.col(count) == 0) | F.col("text").rlike(r"\S")).drop(count)
    return some_left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return ngram_join.one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of fixed length."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored_copy(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
