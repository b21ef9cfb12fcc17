"""Identify languages in two steps: the family, then the language within it.

Languages of one family share most of their letter patterns, which drowns the
few that tell them apart. So one-versus-one linear support vector machines
choose the family first, and machines trained only on that family's texts
choose among its languages.

Texts are described by the shares of hashed letter patterns in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import character_kinds, kinds_in, read_documents
from revrisk.llm.toxicity import id_remainder
from revrisk.sources.sinks import stored_copy

# Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk sl hr sr bg mk",
    "turkic": "tr az kk uz",
    "indic": "hi mr ne bn pa gu",
    "uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
BUCKETS = 4096
# Odd multipliers that mix the characters of a pattern into its hash.
PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@dataclass(frozen=True)
class Machine:
    """Chooses between two labels by the sign of a margin."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


def described(text: str, kinds: np.ndarray) -> np.ndarray | None:
    """Share in percent of each hashed pattern of one to three characters.

    Words are runs of letters in lower case with one mark between them; None
    for a text without letters.
    """
    codes, found = kinds_in(text.lower(), kinds)
    letters = found > 0
    if not letters.any():
        return None
    kept = np.where(letters, codes, 0)[letters | np.concatenate([[True], letters[:-1]])].astype(np.uint64)
    framed = np.concatenate([[0], kept, [0]]).astype(np.uint64)
    singles, pairs = framed * PRIMES[0], framed[1:] * PRIMES[1]
    pairs = singles[:-1] + pairs
    hashed = np.concatenate([singles, pairs, pairs[:-1] + framed[2:] * PRIMES[2]])
    counts = np.bincount((hashed >> np.uint64(40)) % np.uint64(BUCKETS), minlength=BUCKETS)
    return 100.0 * counts / len(hashed)


def training_rows(docs: DataFrame, per_language: int, seed: int = 5) -> DataFrame:
    """Described texts with their language: about ``per_language`` of each."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("lang_rows")).withColumnRenamed("lang", "of_lang")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(2**53))
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(counts), F.col("lang") == F.col("of_lang")).where(draw < per_language / F.col("lang_rows"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = character_kinds()
        for batch in batches:
            yield batch[["doc_id", "lang"]].assign(shares=[described(text, kinds) for text in batch["text"]])

    return sample.select("doc_id", "lang", "text").mapInPandas(describe, "doc_id bigint, lang string, shares array<double>").where(F.col("shares").isNotNull())


def train_machines(rows: DataFrame, groups: dict[str, str]) -> list[Machine]:
    """One machine for each pair of the labels that ``groups`` gives languages."""
    found = []
    for first, second in combinations(sorted(set(groups.values())), 2):
        sides = {lang: float(label == second) for lang, label in groups.items() if label in (first, second)}
        is_second = F.col("lang").isin([lang for lang, side in sides.items() if side])
        pair = rows.where(F.col("lang").isin(list(sides))).select("features", is_second.cast("double").alias("label"))
        model = LinearSVC(maxIter=20, regParam=0.01, standardization=False).fit(pair)
        found.append(Machine(first, second, model.coefficients.toArray(), model.intercept))
    return found


def train(docs: DataFrame, per_language: int = 1000) -> tuple[list[Machine], dict[str, list[Machine]], dict[str, list[str]]]:
    """Machines between families, machines within each, and its languages."""
    rows = stored_copy(docs.sparkSession, training_rows(docs, per_language), "language-sample").select("lang", array_to_vector("shares").alias("features"))
    families: dict[str, list[str]] = {}
    for r in rows.select("lang").distinct().collect():
        families.setdefault(FAMILY_OF.get(r["lang"], r["lang"]), []).append(r["lang"])
    between = train_machines(rows, {lang: family for family, langs in families.items() for lang in langs})
    within = {family: train_machines(rows, {lang: lang for lang in langs}) for family, langs in families.items()}
    return between, within, families


def elect(labels: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[str, float]:
    """The label with most votes, larger margins breaking ties, and the
    confidence of its closest contest."""
    votes = dict.fromkeys(labels, 0.0)
    closest = dict.fromkeys(labels, np.inf)
    for m, margin in zip(machines, margins.tolist(), strict=True):
        for label, own in ((m.first, -margin), (m.second, margin)):
            votes[label] += (own > 0) + 1e-3 * np.tanh(own)
            closest[label] = min(closest[label], own)
    best = max(sorted(labels), key=votes.__getitem__)
    return best, float(1 / (1 + np.exp(-2 * np.clip(closest[best], -20, 20))))


def identify(docs: DataFrame, labelled: DataFrame, per_language: int = 1000) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    Learns from about ``per_language`` rows of ``labelled`` (doc_id, text,
    lang) per language. Texts that are null or have no letter are ``und`` with
    score 0, as is every text when nothing is labelled. Repeated rows are
    judged alike; an empty table gives an empty result; extra columns are
    ignored.
    """
    between, within, families = train(labelled, per_language)
    machines = [*between, *[m for family in sorted(within) for m in within[family]]]
    place = {id(m): i for i, m in enumerate(machines)}
    spans = {family: [place[id(m)] for m in own] for family, own in within.items()}
    weights = np.stack([m.weights for m in machines], 1) if machines else np.zeros((BUCKETS, 0))
    intercepts = np.array([m.intercept for m in machines])

    def judge(text: str | None, kinds: np.ndarray) -> tuple[str, float]:
        shares = described(text or "", kinds) if families else None
        if shares is None:
            return UNDETERMINED, 0.0
        margins = shares @ weights + intercepts
        family, sure = elect(sorted(families), between, margins[: len(between)])
        lang, surer = elect(sorted(families[family]), within[family], margins[spans[family]])
        return lang, sure * surer

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = character_kinds()
        for batch in batches:
            found = [judge(text, kinds) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, lang_pred string, score double")


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = read_documents(spark, data_dir)
    found = identify(docs, docs.where(id_remainder(4) != 2))
    return found.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")
