"""Column expressions and readers shared by the corpus operators.

A *word* is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = re.compile(WORD)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A column used inside a higher-order function's lambda is otherwise
    recomputed for every element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as bigint; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    return F.translate(text, UPPER, LOWER)


SCREEN_SLOTS = 2**20


def screened(rows: DataFrame, key: Column, few: DataFrame, few_key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``few_key``, and the rest.

    Rows with long texts are then joined without moving those that cannot
    match. Keys are compared by hash slot, so the first part may hold others
    too, the second holds none. ``SCREEN_SLOTS`` bounds what is broadcast.
    """

    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SCREEN_SLOTS)).cast("int")

    slots = F.broadcast(few.select(slot(few_key).alias("screen_slot")).distinct())
    same = slot(key) == slots["screen_slot"]
    return rows.join(slots, same, "left_semi"), rows.join(slots, same, "left_anti")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped`` (doc_id)."""
    possible, rest = screened(docs, docs["doc_id"], dropped, F.col("doc_id"))
    return possible.join(dropped, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns]).union(rest)


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 2**22, most_rows: int = 2**14) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, whose texts (``text``) hold about
    ``most_bytes``; a longer text comes alone."""
    for batch in batches:
        ends, start = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = min(max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right"))), start + most_rows)
            yield batch.slice(start, end - start)
            start = end


# No letters are assigned from here on.
LAST_LETTER = 0x323B0


def character_kinds() -> np.ndarray:
    """Per code point: 2 for capital letters, 1 for other letters, 0 else."""
    return np.fromiter((c.isalpha() and 1 + c.isupper() for c in map(chr, range(LAST_LETTER + 1))), dtype=np.uint8)


def kinds_in(text: str, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of ``text`` and the kind of each."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, kinds[np.minimum(codes, LAST_LETTER)]


def summed_counts(rows: DataFrame, count: Callable[[Iterator[pd.DataFrame]], np.ndarray], slices: int = 64, lanes: int = 32) -> np.ndarray:
    """The sum over all tasks of the fixed-size uint32 arrays that ``count``
    makes of its task's rows; empty if there are no tasks.

    Arrays travel in slices and are added up in two steps, so that no task
    gets those of all others. Sums stop at the largest uint32.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lane = TaskContext.get().partitionId() % lanes
        yield pd.DataFrame({"slice": range(slices), "lane": lane, "counts": [part.tobytes() for part in np.array_split(count(batches), slices)]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(c, dtype=np.uint32).astype(np.uint64) for part in parts for c in part["counts"])
        yield pd.DataFrame({"slice": [key[0]], "lane": [0], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    schema = "slice int, lane int, counts binary"
    by_lane = rows.mapInPandas(partial, schema).groupBy("slice", "lane").applyInPandas(add, schema)
    merged = by_lane.groupBy("slice").applyInPandas(add, schema).collect()
    return np.concatenate([np.zeros(0, dtype=np.uint32), *(np.frombuffer(r["counts"], dtype=np.uint32) for r in sorted(merged, key=lambda r: r["slice"]))])
