"""Remove repeated multi-line passages by content-defined chunks of lines.

Boundaries follow from the lines alone: of every ``min_lines`` neighbouring
lines, the one with the smallest hash is a boundary. A passage that two
documents share thus has the same boundaries in both, whatever surrounds it,
and any ``min_lines`` of its lines hold one. A chunk is a boundary with the
neighbours it was chosen from. Lines without a word don't count; they belong
to the chunk they lie in.

Only chunks whose boundary occurs again are hashed, and those that occur more
than once anywhere are compared byte by byte. The first occurrence, by
document id and position, stays; the lines of all others are removed, which
takes a repeated passage out up to its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import WORD, bound, read_documents, screened
from revrisk.sources.sinks import stored_copy


def worded_lines(lines: Column) -> Column:
    """Hash and number of each line with a word."""
    hashed = F.transform(lines, lambda line, i: F.when(line.rlike(WORD), F.struct(F.xxhash64(line).alias("hash"), i.alias("line"))))
    return F.filter(hashed, lambda line: line.isNotNull())


def boundaries(worded: Column, min_lines: int) -> Column:
    """The line with the smallest hash of every ``min_lines`` neighbours."""
    starts = F.slice(worded, 1, F.greatest(F.size(worded) - (min_lines - 1), F.lit(0)))
    return F.transform(starts, lambda _, k: F.array_min(F.slice(worded, k + 1, min_lines)))


def line_chunks(text: Column, min_lines: int = 2) -> Column:
    """Chunks of ``text`` in order: array of struct(start, end, boundary,
    text), with the numbers of their first and last line and the hash of the
    boundary. Shorter texts have none."""

    def cut(lines: Column) -> Column:
        def chunks(worded: Column) -> Column:
            def chunk(boundary: Column, k: Column) -> Column:
                start, end = F.get(worded, k)["line"], F.get(worded, k + (min_lines - 1))["line"]
                text = F.array_join(F.slice(lines, start + 1, end - start + 1), "\n")
                return F.struct(start.alias("start"), end.alias("end"), boundary["hash"].alias("boundary"), text.alias("text"))

            return F.transform(boundaries(worded, min_lines), chunk)

        return bound(worded_lines(lines), chunks)

    return bound(F.split(text, "\n"), cut)


def joined_runs(stretches: Column) -> Column:
    """Sorted stretches, array of struct(start, end), with those that overlap
    or touch made one."""

    def join(found: Column) -> Column:
        starts = F.filter(found, lambda w, i: (i == 0) | (F.get(found, i - 1)["end"] + 1 < w["start"]))
        ends = F.filter(found, lambda w, i: (i == F.size(found) - 1) | (w["end"] + 1 < F.get(found, i + 1)["start"]))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))

    return bound(stretches, join)


def repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Lines to remove: doc_id and ``removed``, an array of struct(start, end)
    in order, one row per document that has any.

    Occurrences carry 128 hash bits instead of their text. Only the texts of
    hashes that repeat are compared byte by byte, by grouping on them; copies
    merge before they move, so a passage that a third of all documents share
    costs one row per task. A chunk that overlaps its own first occurrence,
    as in one line repeated three times, is no copy of it.
    """
    spark = docs.sparkSession

    def repeats(rows: DataFrame, key: str) -> DataFrame:
        return stored_copy(spark, rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > 1).select(key), "line-repeats")

    lines = bound(worded_lines(F.split("text", "\n")), lambda worded: F.array_distinct(boundaries(worded, min_lines)))
    met = repeats(docs.select(F.explode(lines).alias("line")).select(F.col("line.hash").alias("boundary")), "boundary")
    chunks = docs.select("doc_id", F.explode(line_chunks(F.col("text"), min_lines)).alias("c"))
    chunks, _ = screened(chunks, F.col("c.boundary"), met, F.col("boundary"))
    digest = F.struct(F.xxhash64("c.text").alias("a"), F.xxhash64(F.lit(1), F.col("c.text")).alias("b"))
    chunks = chunks.select("doc_id", "c.start", "c.end", digest.alias("digest"), F.col("c.text").alias("chunk"))
    found = stored_copy(spark, chunks.drop("chunk"), "line-hashes")
    possible, _ = screened(chunks, F.col("digest"), repeats(found, "digest"), F.col("digest"))
    equal = possible.groupBy("digest", "chunk").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("first"))
    repeated = equal.where(F.col("n") > 1).select("digest", "first")
    later = found.join(repeated, "digest").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") > F.col("first.end")))
    return later.groupBy("doc_id").agg(joined_runs(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("removed"))


def remove_repeated_chunks(docs: DataFrame, min_lines: int = 2, count: str = "removed_chunks") -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and the column
    ``count`` (the number of cuts) added at the end.

    Null and empty texts stay as they are. Rows that repeat an id and a text
    keep their first occurrence in each of the rows, as they are one document.
    All columns of ``docs`` keep name and type; an empty table stays empty.
    """
    columns = docs.columns
    removals = stored_copy(docs.sparkSession, repeated_lines(docs, min_lines), "line-removals")
    possible, untouched = screened(docs, docs["doc_id"], removals, F.col("doc_id"))
    row, gone = F.col("dedup_row"), F.col("dedup_gone.removed")
    whole = possible.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("dedup_row"))
    joined = whole.join(removals.select(F.struct("doc_id", "removed").alias("dedup_gone")), row["doc_id"] == F.col("dedup_gone.doc_id"), "left")

    def kept(lines: Column) -> Column:
        after = F.concat(F.array(F.lit(0)), F.transform(gone, lambda r: r["end"] + 1))
        until = F.concat(F.transform(gone, lambda r: r["start"]), F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(after, until, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    text = F.when(gone.isNull(), row["text"]).otherwise(bound(F.split(row["text"], "\n"), kept))
    cut = joined.select(*[(text if c == "text" else row[c]).alias(c) for c in columns], F.coalesce(F.size(gone), F.lit(0)).alias(count))
    return cut.union(untouched.select("*", F.lit(0).alias(count)))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that occurred before."""
    return remove_repeated_chunks(read_documents(spark, data_dir).select("doc_id", "text"))
