"""Reject low-quality documents by thresholds learned per language and source.

Fixed cut-offs fit one kind of text and harm others. Here each metric's usual
range is read from quantile sketches of its own (language, source) group. The
sketches merge, so groups too small to speak for themselves use the merged
sketch of their language, and languages too small the one of the corpus.

A document fails when a metric lies far outside its group's middle half
(``reach`` times the quartile distance, which counts as ``least_spread`` at
least), or when it breaks one of the two base rules: fewer than ``min_words``
words, or too many words in repeated five-word windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import WHITE_SPACE, WORD, bound, read_documents, without_ids, words
from revrisk.sources.sinks import stored_copy

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Metric:
    """A share or mean whose unusual values mark poor text."""

    name: str
    least_spread: float
    low_fails: bool = False


METRICS = (
    Metric("symbol_share", 0.01),
    Metric("dup_line_share", 0.1),
    Metric("repeat_share", 0.05),
    Metric("mean_word_chars", 1.0, low_fails=True),
)


def repeated_window_words(word_list: Column) -> Column:
    """Words lying in a five-word window that occurs twice or more.

    Only texts with an equal pair of window hashes pay for sorting windows
    with their positions; sorting keeps long texts at n log n.
    """

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = bound(
            placed,
            lambda a: F.filter(a, lambda x, i: (x.h == F.get(a, i - 1).h) | (x.h == F.get(a, i + 1).h)),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        steps = bound(starts, lambda a: F.transform(a, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(a, i + 1) - p, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    return bound(
        bound(hashes, windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)),
    ).cast("bigint")


def text_counts(text: Column) -> Column:
    """The counts the rules work on, as one struct; all 0 for null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(word_list: Column) -> Column:
        return F.struct(F.size(word_list).cast("bigint").alias("n_words"), repeated_window_words(word_list).alias("n_repeat_words"))

    return F.struct(
        bound(words(text), counts).alias("words"),
        F.char_length(F.translate(text, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        bound(lines, lambda a: F.struct(F.size(a).alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("bigint").alias("n_dup"))).alias("lines"),
    )


def measured(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Counts, base verdict and metrics per document, without its text."""
    c = F.col("c")

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    counts = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c")).select(
        "doc_id",
        "lang",
        "source",
        c.words.n_words.alias("n_words"),
        c.word_chars.alias("word_chars"),
        c.n_symbols.alias("n_symbols"),
        c.lines.n_dup.alias("n_dup_lines"),
        c.words.n_repeat_words.alias("n_repeat_words"),
        c.lines.n.alias("n_lines"),
    )
    n = F.col("n_words")
    return counts.select(
        *[x for x in counts.columns if x != "n_lines"],
        ((n < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n)).alias("base_failed"),
        ratio(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"),
        ratio(F.col("n_repeat_words"), n).alias("repeat_share"),
        ratio(F.col("word_chars"), n).alias("mean_word_chars"),
    )


def thresholds(metrics: DataFrame, reach: float = 3.0, min_group: int = 200) -> DataFrame:
    """Lower and upper limits of each metric per (lang, source).

    Sketches are built once per group from documents that pass the base
    rules and then merged upwards; no document is read again. A group where
    none passes takes the limits of its language or of the corpus.
    """

    def merged(prefix: str) -> list[Column]:
        return [F.kll_merge_agg_double(F.col(m.name)).alias(f"{prefix}_{m.name}") for m in METRICS]

    sketches = [F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m.name)), F.lit(1024)).alias(m.name) for m in METRICS]
    groups = metrics.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"), *sketches)
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), *merged("lang")).withColumnRenamed("lang", "of_lang")
    overall = groups.agg(F.sum("n").alias("all_n"), *merged("all"))
    joined = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(overall))  # overall is one row
    limits = []
    for m in METRICS:
        sketch = (
            F.when(F.col("n") >= min_group, F.col(m.name)).when(F.col("lang_n") >= min_group, F.col(f"lang_{m.name}")).when(F.col("all_n") > 0, F.col(f"all_{m.name}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(m.least_spread))
        limits.append((high + reach * spread).alias(f"{m.name}_high"))
        if m.low_fails:
            limits.append((low - reach * spread).alias(f"{m.name}_low"))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge(docs: DataFrame, reach: float = 3.0, min_group: int = 200, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    Null text counts as empty and fails; null languages and sources form
    groups of their own; repeated rows are judged alike; an empty table gives
    an empty result. Extra columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    metrics = stored_copy(spark, measured(docs, min_words, max_repeat_percent), "quality-metrics")
    limits = stored_copy(spark, thresholds(metrics, reach, min_group), "quality-limits")
    outside = F.lit(False)
    for m in METRICS:
        outside = outside | F.coalesce(F.col(m.name) > F.col(f"{m.name}_high"), F.lit(False))
        if m.low_fails:
            outside = outside | F.coalesce(F.col(m.name) < F.col(f"{m.name}_low"), F.lit(False))
    joined = metrics.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~outside).alias("kept")
    )


def without_rejected(docs: DataFrame, **rules: float) -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects."""
    rejected = judge(docs, **rules).where(~F.col("kept")).select("doc_id")
    return without_ids(docs, stored_copy(docs.sparkSession, rejected, "quality-rejected"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and counts of every document."""
    return judge(read_documents(spark, data_dir))
