"""Mix sources to target weights by repeating documents.

Sizes are summed per source; each source gets a share of the wanted total by
weight, but never more than ``max_repeats`` times its own size. The excess of
capped sources goes to the others by weight. A source's repetition rate is
its target over its size: every document is emitted floor(rate) times, plus
once more with probability equal to the fraction, drawn from a hash of its id
so that reruns and retried tasks agree. The few documents that hold a large
part of their source take turns by size instead of drawing apart, at the same
probability each, since a few lucky draws would miss the target by far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.llm.text import read_documents, word_count
from revrisk.sources.sinks import stored_copy

WEIGHTS = (5, 2, 1)
# A document takes turns if it holds more than this part of its source, so at most as many do as fit.
LARGE_PART = 1 / 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Target per source from one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn. Sources
    are capped in order of size per weight, so the level at which the rest
    share is found in one pass over the sorted sources instead of by
    resharing until nothing is above its cap. The windows hold one row per
    source, not per document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = max_repeats * F.col("source_size")
    ranked = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))).withColumn("cap", cap)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = ranked.withColumn("level", level).withColumn("place", F.row_number().over(by_level))
    # The first source that stays under its cap sets the level of all after it, equals included.
    uncapped = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct("place", "level"))
    shared = F.min(uncapped).over(everything)["level"]
    return levelled.select("source", "source_size", F.least(F.col("cap"), F.coalesce(shared * F.col("weight"), F.col("cap"))).alias("target"))


def draw(value: Column, seed: int) -> Column:
    """An even number in [0, 1) that depends on ``value`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(value, F.lit(seed)), 11) / F.lit(float(2**53))


def copies(rate: Column, doc_id: Column, turn: Column, seed: int) -> Column:
    """floor(rate), plus one copy with probability equal to its fraction: by a
    draw of the document's own or, if it has a ``turn``, whenever the rates
    of the turns so far add up to another whole number."""
    by_turn = F.floor(turn["start"] + turn["number"] * rate) - F.floor(turn["start"] + (turn["number"] - 1) * rate)
    return F.coalesce(by_turn, F.floor(rate) + (draw(doc_id, seed) < rate - F.floor(rate)).cast("int")).cast("int")


def turns(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """One row per large document (turn_id, turn): its number by size within
    its source and where the source's count of copies starts."""
    large = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).where(F.col("size") > LARGE_PART * F.col("source_size"))
    one_each = large.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("own")).select("doc_id", "own.*")
    number = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("size"), "doc_id"))
    return one_each.select(F.col("doc_id").alias("turn_id"), F.struct(number.alias("number"), draw(F.col("source"), seed).alias("start")).alias("turn"))


def rates(docs: DataFrame, seed: int, **shares: object) -> tuple[DataFrame, DataFrame]:
    """One row per source (of_source, source_size, target, rate), and the
    turns of large documents. Both are small, so joins move no texts."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored_copy(docs.sparkSession, targets.withColumn("rate", rate), "mixing-targets")
    return targets, F.broadcast(turns(sized, targets, seed))


def mixing_plan(docs: DataFrame, seed: int = 17, **shares: object) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size in words, source_size, target and copies; ``shares``
    are those of :func:`source_targets`. Null text has size 0; a null source is
    a source of its own; a source without words gets target 0 and no copies;
    sources that tie in size per weight share alike; rows with the same id and
    source get equally many copies; long texts are counted whole; an empty
    table gives an empty plan. Extra columns are ignored.
    """
    targets, large = rates(docs, seed, **shares)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .join(large, F.col("doc_id") == F.col("turn_id"), "left")
        .select("doc_id", "size", "source_size", "target", copies(F.col("rate"), F.col("doc_id"), F.col("turn"), seed).alias("copies"))
    )


def mixed_documents(docs: DataFrame, seed: int = 17, **shares: object) -> DataFrame:
    """The mix itself: every document as often as its plan says.

    Keeps the columns and types of ``docs``; documents with no copy are gone.
    """
    columns = docs.columns
    targets, large = rates(docs, seed, **shares)
    targets = targets.select(F.struct("of_source", "rate").alias("mixing_target"))
    large = large.select(F.struct("turn_id", "turn").alias("mixing_turn"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("mixing_row"))
    row, target, turn = F.col("mixing_row"), F.col("mixing_target"), F.col("mixing_turn")
    repeated = (
        whole.join(targets, row["source"].eqNullSafe(target["of_source"]))
        .join(F.broadcast(large), row["doc_id"] == turn["turn_id"], "left")
        .withColumn("mixing_copy", F.explode(F.array_repeat(F.lit(1), copies(target["rate"], row["doc_id"], turn["turn"], seed))))
    )
    return repeated.select(*[row[c].alias(c) for c in columns])


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, beside its source's target."""
    plan = mixing_plan(read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
