"""Remove passages that repeat across documents by hashing windows of words.

A passage counts as repeated if ``min_words`` words in a row or more occurred
before, by document id and position, in any case and parted by any white
space. Each window of that many words is looked up, so passages are found
wherever they start and end, and removed up to their edges. Shorter repeats
happen by chance in clean text and stay.

Most windows occur once. To rule them out cheaply, each window is first
represented by the part of it, half as long, that has the smallest hash.
Neighbouring windows mostly share that part, and equal windows always do, so
only windows whose part occurs again are hashed whole and compared. Each
removal keeps its offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.llm.line_dedup import joined_runs
from revrisk.llm.text import LAST_LETTER, kinds_in, read_documents, screened
from revrisk.sources.sinks import discard, stored_copy

TEXTS_AT_ONCE = 500
# A window, or a slot of them, is hot if it makes up this share of all, so there are at most 1000.
HOT_SHARE = 0.001
HOT_SLOTS = 2**16
# The white-space character with the highest code point.
LAST_SPACE = 0x3000


def word_hashes(text: str | None) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(word) for word in (text or "").lower().split()], dtype=np.uint64)


def printed_kinds() -> np.ndarray:
    """Per code point: whether it belongs to a word, so is no white space."""
    printed = np.ones(LAST_LETTER + 1, dtype=bool)
    printed[[code for code in range(LAST_SPACE + 1) if chr(code).isspace()]] = False
    return printed


def word_starts(text: str, printed: np.ndarray) -> np.ndarray:
    """Offsets of the first character of each word, then the text's length."""
    _, in_word = kinds_in(text, printed)
    return np.append(np.flatnonzero(in_word & ~np.append(False, in_word[:-1])), len(text))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbours, one from every position.

    Two windows that touch or overlap make a longer one, up to twice as long.
    """
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes, covered = hashes ^ (hashes >> np.uint64(32)), covered + step
    return hashes


def window_parts(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half-long parts, and for each window the number of the
    one that represents it: the smallest, of equal ones the first.

    The smaller of two neighbouring choices is that of a longer stretch.
    """
    size = (min_words + 1) // 2
    parts = window_hashes(hashes, size)
    chosen, covered, choices = np.arange(len(parts)), 1, min_words - size + 1
    while covered < choices:
        step = min(covered, choices - covered)
        left, right = chosen[:-step], chosen[step:]
        chosen, covered = np.where(parts[right] < parts[left], right, left), covered + step
    return parts, chosen


def representative_parts(docs: DataFrame, min_words: int) -> DataFrame:
    """doc_id, part and how often the document has it in different places."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            counts = np.zeros(len(batch), dtype=np.int64)
            for i, text in enumerate(batch["text"]):
                hashes = word_hashes(text)
                if len(hashes) >= min_words:
                    parts, chosen = window_parts(hashes, min_words)
                    found.append(np.unique(parts[np.unique(chosen)], return_counts=True))
                    counts[i] = len(found[-1][0])
            part, times = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), counts), "part": part.view(np.int64), "times": times})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id bigint, part bigint, times int")


def possible_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Windows whose part is among the document's ``parts``: doc_id, offsets
    of the first character and the last one before the next word, two hashes
    of the window (96 bits, so that different ones never meet in practice), and
    whether the document itself had it before, without overlap."""

    def windows(text: str, wanted: np.ndarray, printed: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = word_hashes(text)
        parts, chosen = window_parts(hashes, min_words)
        at = np.flatnonzero(np.isin(parts.view(np.int64)[chosen], wanted))
        found = window_hashes(hashes, min_words)[at].view(np.int64)
        check = window_hashes(hashes ^ (hashes >> np.uint64(32)), min_words)[at].astype(np.uint32).view(np.int32)
        _, first, same = np.unique(found, return_index=True, return_inverse=True)
        starts = word_starts(text, printed)
        return starts[at], starts[at + min_words] - 1, found, check, at >= at[first][same] + min_words

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        printed = printed_kinds()
        for batch in (whole[at : at + TEXTS_AT_ONCE] for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
            found = [windows(text, wanted, printed) for text, wanted in zip(batch["text"], batch["parts"], strict=True)]
            columns = dict(zip(("start", "end", "window", "check", "again"), map(np.concatenate, zip(*found, strict=True)), strict=True))
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])} | columns)

    return docs.select("doc_id", "text", "parts").mapInPandas(find, "doc_id bigint, start int, end int, window bigint, check int, again boolean")


def repeated_spans(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Spans to remove per document: doc_id and ``removed``, an array of
    struct(start, end), in order.

    Repeated hashes are counted with map-side aggregation, so a passage that
    most documents share is one row per task there. Its occurrences are then
    spread over tasks, so none gets them all.
    """
    spark = docs.sparkSession
    parts = stored_copy(spark, representative_parts(docs, min_words), "text-parts")
    often = parts.groupBy("part").agg(F.sum("times").alias("n")).where(F.col("n") > 1).select("part")
    wanted = stored_copy(spark, parts.join(often, "part").groupBy("doc_id").agg(F.collect_set("part").alias("parts")), "text-wanted")
    possible, _ = screened(docs.select("doc_id", "text"), F.col("doc_id"), wanted, F.col("doc_id"))
    found = stored_copy(spark, possible_windows(possible.join(wanted, "doc_id"), min_words), "text-windows")
    discard(parts, wanted)
    key = ["window", "check"]
    # A hot window makes its slot hot, so only windows of hot slots are counted one by one.
    least, slot = HOT_SHARE * found.count(), F.pmod("window", F.lit(HOT_SLOTS))
    slots = [r["slot"] for r in found.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()]
    counted = found.where(slot.isin(slots)).groupBy(*key).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    hot = stored_copy(spark, counted.where(F.col("n") >= least).select(*key, F.col("first").alias("hot_first")), "text-hot-windows")
    marked = found.join(F.broadcast(hot), key, "left")
    # Rows of hot windows know their first occurrence and are spread by document.
    spread = F.when(F.col("hot_first").isNotNull(), F.col("doc_id"))
    first = F.coalesce("hot_first", F.min("doc_id").over(Window.partitionBy(*key, spread)))
    later = marked.withColumn("first", first).where(F.col("doc_id") > F.col("first"))
    spans = later.select("doc_id", "start", "end").union(found.where("again").select("doc_id", "start", "end"))
    runs = spans.groupBy("doc_id").agg(joined_runs(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("runs"))
    return runs.select("doc_id", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), (r["end"] + 1).alias("end"))).alias("removed"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """doc_id, the text that stays, and the removed spans of the original.

    Offsets count code points from 0; ends are exclusive. Null texts stay
    null, empty ones empty, both with no spans. Rows that repeat an id are
    taken as one document. An empty table gives an empty result; extra
    columns are ignored.
    """
    spans = stored_copy(docs.sparkSession, repeated_spans(docs, min_words), "text-spans")
    possible, untouched = screened(docs.select("doc_id", "text"), F.col("doc_id"), spans, F.col("doc_id"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    spans_end = F.concat(F.array(F.lit(0)), F.transform("removed", lambda s: s["end"]))
    next_start = F.concat(F.transform("removed", lambda s: s["start"]), F.array(F.char_length("text")))
    kept = F.array_join(F.zip_with(spans_end, next_start, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), "")
    cut = possible.join(spans, "doc_id", "left").select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"), F.coalesce("removed", none).alias("removed")
    )
    return cut.union(untouched.select("doc_id", "text", none.alias("removed")))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    return remove_repeated_passages(read_documents(spark, data_dir))
