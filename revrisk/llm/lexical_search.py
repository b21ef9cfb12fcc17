"""Rank all documents for each item of a benchmark by the words they share.

No index of the documents is built. The terms of all items go into one
Aho-Corasick automaton, each guarded by a separator on both sides so that it
only matches whole terms. Tasks run it over their texts twice: first to count
how many documents hold each term, then to count each term's occurrences per
document, credit them to the items that hold the term, and keep the best
documents of every item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from revrisk.llm.text import ascii_lower, read_documents, slices
from revrisk.sources.sinks import discard, stored_copy

# ASCII digits and letters, and every character beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# UTF-8 text to terms between single-byte separators: A-Z in lower case, other
# ASCII characters than digits and letters to spaces.
SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Characters of item terms in one automaton, which takes some 50 bytes for each.
AUTOMATON_CHARS = 2**20
# Scores held at a time by a task: documents times items.
SCORE_CELLS = 2**21


@dataclass(frozen=True)
class Terms:
    """An automaton whose outputs number the terms, and the items of term i:
    ``items[item_ends[i - 1] : item_ends[i]]``."""

    automaton: ahocorasick.Automaton
    item_ends: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[list[str]]) -> Terms:
        holders: dict[str, list[int]] = {}
        for number, terms in enumerate(items):
            for term in terms:
                holders.setdefault(term, []).append(number)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(holders):
            automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
        automaton.make_automaton()
        return cls(automaton, np.cumsum([len(h) for h in holders.values()]), np.array(list(chain.from_iterable(holders.values()))))

    def __len__(self) -> int:
        return len(self.item_ends)

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text, known or not; then, for each known term of each
        text, the text's place, the term's number and its occurrences."""
        data = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        joined = b" ".join([b"", *data, b""]).translate(SEPARATED)
        ends = np.cumsum([len(t) + 1 for t in data])
        inside = np.frombuffer(joined, dtype=np.uint8) != 32
        last = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        n_terms = np.diff(np.searchsorted(last, ends, side="right"), prepend=0)
        # Bytes travel as characters of the same number; hits are pairs of end and term.
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(joined.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
        keys, times = np.unique(np.searchsorted(ends, hits[:, 0]) * len(self) + hits[:, 1], return_counts=True)
        return n_terms, keys // len(self), keys % len(self), times


@dataclass(frozen=True)
class Corpus:
    """What scores depend on beside the document: documents with a term,
    their terms in all, and the weight of each term of the automaton."""

    documents: int
    terms: int
    weights: np.ndarray

    def scores(self, known: Terms, texts: pa.Array, n_items: int) -> np.ndarray:
        """One row per text, one column per item."""
        n_terms, text, term, times = known.found(texts)
        dampening = 20 * (50 + 50 * n_terms * self.documents // max(self.terms, 1))
        gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + dampening[text]))
        holders = np.diff(known.item_ends, prepend=0)[term]
        # Positions of the items of each hit's term, one hit after the other.
        at = np.arange(holders.sum()) + np.repeat(known.item_ends[term] - np.cumsum(holders), holders)
        result = np.zeros(len(texts) * n_items, dtype=np.int64)
        np.add.at(result, np.repeat(text * n_items, holders) + known.items[at], np.repeat(gain, holders))
        return result.reshape(-1, n_items)


def corpus_of(docs: DataFrame, known: Broadcast, n_terms: int) -> Corpus:
    """Count documents, their terms and the documents of each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the documents with a term and all terms.
        counts = np.zeros(n_terms + 2, dtype=np.int64)
        for batch in slices(batches):
            lengths, _, term, _ = known.value.found(batch["text"])
            counts[:-2] += np.bincount(term, minlength=n_terms)
            counts[-2:] += (np.count_nonzero(lengths), lengths.sum())
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"term": seen.astype(np.int32), "n": counts[seen]})

    totals = np.zeros(n_terms + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    documents, terms = totals[-2:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in totals[:-2].tolist()]
    return Corpus(documents, terms, np.array(weights, dtype=np.int64))


def best_of(numbers: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` best rows: high scores, then low ids."""
    order = np.lexsort((ids, -scores, numbers))
    in_order = numbers[order]
    first = np.searchsorted(in_order, in_order)
    return order[np.arange(len(order)) - first < k]


def best_in_tasks(docs: DataFrame, known: Broadcast, corpus: Broadcast, n_items: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every item, none of which is lost."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64)] * 3
        least = np.ones(n_items, dtype=np.int64)
        waiting, held = [kept], 0

        def settle() -> None:
            nonlocal kept, waiting, held
            merged = [np.concatenate(parts) for parts in zip(*waiting)]
            best = best_of(*merged, k)
            kept = [column[best] for column in merged]
            waiting, held = [kept], 0
            full = np.flatnonzero(np.bincount(kept[0], minlength=n_items) == k)
            least[full] = kept[1][np.searchsorted(kept[0], full, side="right") - 1]

        for batch in slices(batches, most_rows=max(1, SCORE_CELLS // n_items)):
            scores = corpus.value.scores(known.value, batch["text"], n_items)
            text, item = np.nonzero(scores >= least)
            waiting.append([item, scores[text, item], batch["doc_id"].to_numpy(zero_copy_only=False)[text]])
            held += len(text)
            if held > 2 * k * n_items:
                settle()
        settle()
        yield pa.RecordBatch.from_pydict(dict(zip(("item", "score", "doc_id"), kept)))

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rank, "item bigint, score bigint, doc_id bigint")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank, doc_id, score.

    Equal scores rank by ascending doc_id. A term's weight falls with the
    number of documents that hold it; its gain rises with its occurrences, and
    the slower the longer the document. Null and empty texts have no terms:
    such documents are never ranked, such items have no rows. Rows of the same
    item_id (null too) form one item. Repeated documents are ranked each;
    those without a doc_id count in the statistics but cannot be ranked. Long
    texts are read whole. Extra columns are ignored.

    Items are dealt into groups by the size of their terms, so that each
    automaton is small enough to broadcast; the texts are read for each group.
    """
    spark = docs.sparkSession
    terms = items.select("item_id", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    by_item = stored_copy(spark, terms.groupBy("item_id").agg(F.collect_set(ascii_lower(F.col("term"))).alias("terms")), "search-items")
    chars = by_item.agg(F.sum(F.aggregate("terms", F.lit(0).cast("bigint"), lambda n, t: n + F.char_length(t)))).first()[0] or 0
    groups = 1 + chars // AUTOMATON_CHARS
    id_type = by_item.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    for group in range(groups):
        members = by_item.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if members:
            result = result.union(rank_for_group(members, id_type, docs, k))
    discard(by_item)
    return result


def rank_for_group(members: list[Row], id_type: str, docs: DataFrame, k: int) -> DataFrame:
    """:func:`rank_documents` for the items that one automaton holds."""
    spark = docs.sparkSession
    known = Terms.of([m["terms"] for m in members])
    sent = spark.sparkContext.broadcast(known)
    corpus = spark.sparkContext.broadcast(corpus_of(docs, sent, len(known)))
    best = best_in_tasks(docs, sent, corpus, len(members), k)
    # First within lanes of ids, so that no task ranks the rows of all others.
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, m["item_id"]) for i, m in enumerate(members)], f"item bigint, item_id {id_type}")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"), read_documents(spark, data_dir))
