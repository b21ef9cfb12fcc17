"""Score documents for toxicity with boosted trees over dense text features.

The features are densities of a lexicon learned from labelled documents (also
in disguised spelling), how near its words stand to second-person words, and
the rates of capitals, punctuation and disguised words. MLlib's boosted trees
are fitted on one part of the labelled sample and an isotonic regression on
the other turns their margin into a calibrated probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import WORD_PATTERN, character_kinds, kinds_in, read_documents
from revrisk.sources.sinks import stored_copy

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
# Characters that stand for a letter in disguised spelling.
LOOK_ALIKES = str.maketrans("013457@$!", "oieastasi")
NOT_LETTER = re.compile(r"[\W\d_]+")
EDGES = ".,;:!?\"'()[]"
NEAR = 3

FEATURES = (
    "lexicon_density",
    "lexicon_hits",
    "lexicon_weight",
    "disguised_hits",
    "near_second_person",
    "second_person_density",
    "capitals",
    "punctuation",
    "disguised_words",
    "length",
)


def plain(word: str) -> str:
    """The letters of ``word`` in lower case."""
    return NOT_LETTER.sub("", word.lower())


def undisguised(word: str) -> str:
    """``word`` with look-alike characters read as letters."""
    return NOT_LETTER.sub("", word.lower().strip(EDGES).translate(LOOK_ALIKES))


class WordMarks(dict):
    """Marks of a word, found once per distinct word and kept for up to
    ``capacity`` words: the log-odds its lexicon entry has, whether it is
    disguised, and whether it is a second-person word."""

    def __init__(self, lexicon: dict[str, float], capacity: int = 300_000):
        super().__init__()
        self.lexicon = lexicon
        self.kinds = character_kinds()
        self.capacity = capacity

    def __missing__(self, word: str) -> tuple[float, bool, bool] | None:
        letters, odd = word.lower().strip(EDGES), False
        if not letters.isalpha():
            odd = any(map(str.isalpha, letters))
            letters = NOT_LETTER.sub("", letters)
        weight = self.lexicon.get(letters, 0.0) or (odd and self.lexicon.get(undisguised(word), 0.0))
        marks = (weight, odd, letters in SECOND_PERSON)
        if len(self) < self.capacity:
            self[word] = marks if any(marks) else None
        return marks if any(marks) else None


def text_features(text: str | None, marks: WordMarks) -> list[float]:
    """The values of ``FEATURES``; all 0 for a text without words."""
    found = WORD_PATTERN.findall(text or "")
    if not found:
        return [0.0] * len(FEATURES)
    marked = [(i, m) for i, m in enumerate(map(marks.__getitem__, found)) if m]
    hits = [(i, weight, odd) for i, (weight, odd, _) in marked if weight]
    people = np.array([i for i, (_, _, person) in marked if person])
    near = 0.0
    if hits and len(people):
        at = np.array([i for i, _, _ in hits])
        after = np.searchsorted(people, at)
        distance = np.minimum(np.abs(people[np.minimum(after, len(people) - 1)] - at), np.abs(at - people[np.maximum(after - 1, 0)]))
        near = float((distance <= NEAR).mean())
    n, chars = len(found), sum(map(len, found))
    _, small, capital = np.bincount(kinds_in(text, marks.kinds)[1], minlength=3).tolist()
    return [
        100 * len(hits) / n,
        math.log1p(len(hits)),
        sum(weight for _, weight, _ in hits) / n,
        math.log1p(sum(odd for _, _, odd in hits)),
        near,
        len(people) / n,
        capital / max(small + capital, 1),
        1 - (small + capital) / chars,
        sum(odd for _, (_, odd, _) in marked) / n,
        math.log1p(n),
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the ``keep`` columns and one column per feature."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = WordMarks(lexicon)
        for batch in batches:
            values = np.array([text_features(text, marks) for text in batch["text"]], dtype=np.float64).reshape(-1, len(FEATURES))
            yield pd.concat([batch[["doc_id", *keep]].reset_index(drop=True), pd.DataFrame(values, columns=list(FEATURES))], axis=1)

    schema = ", ".join(["doc_id bigint", *[f"{k} {docs.schema[k].dataType.simpleString()}" for k in keep], *[f"{f} double" for f in FEATURES]])
    return docs.select("doc_id", "text", *keep).mapInPandas(run, schema)


def learn_lexicon(labelled: DataFrame, n_toxic: int, n_clean: int, size: int = 2000) -> dict[str, float]:
    """Words that mark toxic documents, with their log-odds.

    At most ``size`` words, those whose log-odds of occurring in a toxic
    document stand furthest above chance.
    """

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, t) for text, t in zip(batch["text"], batch["toxic"], strict=True) for w in {plain(x) for x in WORD_PATTERN.findall(text or "")} if w]
            yield pd.DataFrame(rows, columns=["word", "toxic"])

    seen = labelled.select("text", "toxic").mapInPandas(distinct, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    bad, good = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    odds = F.log(bad / F.lit(n_toxic + 1.0)) - F.log(good / F.lit(n_clean + 1.0))
    scored = seen.where(F.col("bad") >= max(3, n_toxic // 100)).select("word", odds.alias("odds"), (odds / F.sqrt(1 / bad + 1 / good)).alias("z"))
    return {r["word"]: r["odds"] for r in scored.where(F.col("z") > 2.4).orderBy(F.desc("z"), "word").limit(size).collect()}


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, seed: int = 7) -> DataFrame:
    """About ``max_rows`` labelled documents at most, drawn by a hash of the id."""
    usable = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = max_rows / max(usable.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(2**53))
    # The sample's ids are broadcast: max_rows bounds them.
    return docs.select("doc_id", "text").join(F.broadcast(usable.where(draw < share)), "doc_id")


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, trees: int = 25, depth: int = 3) -> DataFrame:
    """doc_id and ``score``, the probability that the document is toxic.

    ``labels`` (doc_id, toxic) are the only rows learned from; at most about
    ``max_rows`` of them, drawn over all. Null and empty texts are scored from
    zero features. Without labels of both kinds the score is their common
    value, 0 if there is none. Repeated rows score alike; an empty table gives
    an empty result; extra columns are ignored.
    """
    spark = docs.sparkSession
    sample = stored_copy(spark, labelled_sample(docs, labels, max_rows), "toxicity-sample")
    kinds = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not (kinds.get(0) and kinds.get(1)):
        return docs.select("doc_id", F.lit(1.0 if kinds.get(1) else 0.0).alias("score"))
    # The lexicon is learned without the rows that calibrate, on which it would look better than it is.
    calibration = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0
    known = {r["toxic"]: r["n"] for r in sample.where(~calibration).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    lexicon = learn_lexicon(sample.where(~calibration), known.get(1, 0), known.get(0, 0))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = stored_copy(spark, with_features(sample, lexicon, ("toxic",)), "toxicity-features")
    fitting = rows.where(~calibration).sort("doc_id").coalesce(4)
    if fitting.select("toxic").distinct().count() < 2:
        fitting = rows
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=11).fit(assembler.transform(fitting))

    def margin(df: DataFrame) -> DataFrame:
        found = model.transform(assembler.transform(df))
        return found.withColumn("margin", vector_to_array("rawPrediction")[1])

    # Two made-up ends keep the curve defined when one class is missing here.
    judged = margin(rows.where(calibration)).select("margin", F.col("toxic").cast("double").alias("toxic"))
    ends = spark.createDataFrame([(-10.0, 0.0), (10.0, 1.0)], "margin double, toxic double")
    curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(judged.union(ends))
    return curve.transform(margin(with_features(docs, lexicon)).select("doc_id", "margin")).select("doc_id", "score")


def id_remainder(divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = score_toxicity(read_documents(spark, data_dir), labels.where(id_remainder(5) != 0))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
