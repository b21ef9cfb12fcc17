"""Find near-duplicate documents by an exact n-gram Jaccard join.

Two documents link when their sets of word n-grams overlap by ``percent`` of
their union or more. A pair can only link if the sets share an n-gram among
the first few of each in one common order, so only those prefixes are joined:

1. N-grams are ordered from rare to frequent by a count of fixed size over
   all documents, so that shared passages and boilerplate come last.
2. Documents with equal prefixes and set size collapse into one group, and
   groups are paired through the n-grams that several of them share.
3. Groups expand to their distinct sets. A short sketch of each set bounds how
   much two sets differ and rules out most pairs; the others are compared
   exactly.

What is wanted is which documents hang together, not every pair. Each shared
n-gram first compares its members with one of them; only members that this
leaves in different components are compared with the others. A group of
near copies thus costs its size, not its square, and no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import WHITE_SPACE, read_documents, screened, summed_counts, without_ids
from revrisk.sources.sinks import discard, stored_copy

SLOTS = 2**20
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


@dataclass(frozen=True)
class Rule:
    """When two documents link: n-gram length and percent of the union."""

    words: int = 5
    percent: int = 80

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def allows(self, different: int, sizes: int) -> bool:
        """Whether sets with ``sizes`` n-grams together link if ``different``
        of these are in one set only."""
        return (100 + self.percent) * different <= (100 - self.percent) * sizes


class Shingler:
    """Hashes word n-grams of whole texts with array operations.

    A word's hash is a polynomial over its UTF-8 bytes, A-Z read as a-z. Sums
    over the text up to each byte give all words at once: the difference
    between a word's ends, shifted back to the start of the text.
    """

    BASE = 0xD1342543DE82EF95

    def __init__(self, n: int):
        self.n = n
        codes = np.arange(1, 257, dtype=np.uint64) * MIXERS[0]
        codes = (codes ^ codes >> np.uint64(32)) * MIXERS[1]
        codes[65:91] = codes[97:123]
        self.in_word = np.ones(256, dtype=np.int8)
        self.in_word[[*WHITE_SPACE.encode()]] = 0
        self.codes = codes ^ codes >> np.uint64(29)
        self.reserve(2**16)

    def reserve(self, length: int) -> None:
        """Powers of the base, and of its inverse modulo 2**64."""
        bases = [self.BASE, pow(self.BASE, -1, 2**64)]
        self.powers, self.back = (np.cumprod(np.array([1] + [b] * length, dtype=np.uint64)) for b in bases)

    def words(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if len(data) >= len(self.powers):
            self.reserve(2 * len(data))
        edges = np.flatnonzero(np.diff(self.in_word[data], prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        found = (sums[ends] - sums[starts]) * self.back[starts]
        return (found ^ found >> np.uint64(29)) * MIXERS[0]

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the text's word n-grams.

        A text with fewer words has its whole word sequence as one n-gram; a
        text without words has none.
        """
        words = self.words(text or "")
        if not len(words):
            return words
        n = min(self.n, len(words))
        mixed = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            mixed = (mixed ^ words[i : len(words) - n + 1 + i]) * MIXERS[i % len(MIXERS)]
            mixed ^= mixed >> np.uint64(31)
        return np.unique(mixed)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit per hash slot: whether an odd number of n-grams fall there.

    An n-gram in one of two sets changes one bit, so their sketches differ in
    no more bits than the sets in n-grams. There are about as many slots as
    n-grams, always a power of two.
    """
    slots = 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound, from their sketches, on how many n-grams are in only one
    of two sets. The longer sketch is folded to the length of the shorter."""
    words = min(len(one), len(two)) // 8
    folded = [np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint64).reshape(-1, words), axis=0) for x in (one, two)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def slot_counts(docs: DataFrame, rule: Rule) -> np.ndarray:
    """How many documents have an n-gram in each of ``SLOTS`` hash slots.

    The counts only order n-grams, so slots shared by several do no harm.
    """

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        shingler, counts = Shingler(rule.words), np.zeros(SLOTS, dtype=np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingler.shingles(text) % np.uint64(SLOTS), np.uint32(1))
        return counts

    return summed_counts(docs.select("text"), count)


def prefixes(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per document: set size ``n``, a 128-bit digest of the set (a, b), its
    prefix, the rarest n-grams of which a linking document has one, and its
    sketch."""
    order = docs.sparkSession.sparkContext.broadcast(slot_counts(docs, rule))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, rank = Shingler(rule.words), order.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingler.shingles(text)
                n = len(found)
                length = n - int(rule.least_overlap(np.int64(n))) + 1 if n else 0
                first = found[np.lexsort((found, rank[found % np.uint64(SLOTS)]))[:length]]
                a = int(np.bitwise_xor.reduce(found * MIXERS[1] ^ found >> np.uint64(32))) if n else 0
                b = int(np.add.reduce((found ^ found >> np.uint64(27)) * MIXERS[2])) if n else 0
                rows.append((doc_id, n, a - 2**63, b - 2**63, first.view(np.int64), sketch(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "a", "b", "prefix", "sketch"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n bigint, a bigint, b bigint, prefix array<bigint>, sketch binary")


def shared_members(found: DataFrame, rule: Rule) -> DataFrame:
    """Rows (bucket, doc_id, n, left, hub, members): distinct sets that must be
    compared when they meet in a bucket.

    A bucket is an n-gram that two prefix groups share, within a band of set
    sizes, or a prefix group that holds several sets. ``left`` counts the
    set's n-grams from that one on, in the common order. ``hub`` is the
    bucket's member with the smallest id, ``members`` their number.
    """
    spark = found.sparkSession
    firsts = found.groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"))
    copies = found.join(firsts, ["n", "a", "b"]).where((F.col("doc_id") != F.col("first")) | (F.col("n") == 0)).select("doc_id")
    distinct = without_ids(found.drop("sketch"), stored_copy(spark, copies, "ngram-copies"))
    sets = stored_copy(spark, distinct.select("doc_id", "n", "prefix", F.xxhash64("n", "prefix").alias("grouped")), "ngram-sets")
    groups = sets.groupBy("grouped").agg(F.min("doc_id").alias("leader"), F.count("*").alias("sets")).where(F.col("sets") > 1)
    grouped = stored_copy(spark, sets.select("doc_id", "n", "grouped").join(groups, "grouped"), "ngram-groups")
    others = grouped.where(F.col("doc_id") != F.col("leader")).select("grouped", F.col("doc_id").alias("other"))
    led = without_ids(sets, others.select(F.col("other").alias("doc_id"))).select("doc_id", "grouped", "n", F.posexplode("prefix").alias("at", "gram"))
    shared = stored_copy(spark, led.groupBy("gram").agg(F.count("*").alias("groups")).where(F.col("groups") > 1).select("gram"), "ngram-shared")
    # Linking sets differ in size by less than one band, so they meet in the
    # band of the larger one.
    band = F.floor(F.log(F.col("n").cast("double")) / F.lit(float(np.log(100 / rule.percent)) + 1e-9))
    bucket = F.explode(F.array(F.xxhash64("gram", band), F.xxhash64("gram", band + 1))).alias("bucket")
    leaders = stored_copy(spark, led.join(shared, "gram").select("grouped", bucket, "doc_id", "n", (F.col("n") - F.col("at")).alias("left")), "ngram-leaders")
    # Sets of one group have the same size and prefix, so they go where their leader goes.
    led_by, _ = screened(leaders, F.col("grouped"), others, F.col("grouped"))
    across = led_by.join(others, "grouped").select("bucket", F.col("other").alias("doc_id"), "n", "left")
    within = grouped.select(F.col("grouped").alias("bucket"), "doc_id", "n", F.col("n").alias("left"))
    met = leaders.drop("grouped").union(across).union(within)
    several = met.groupBy("bucket").agg(F.min(F.struct("doc_id", "n", "left")).alias("hub"), F.count("*").alias("members")).where(F.col("members") > 1)
    buckets = stored_copy(spark, met.join(several, "bucket"), "ngram-buckets")
    discard(sets, leaders)
    return buckets


def possible_links(pairs: DataFrame, found: DataFrame, rule: Rule) -> DataFrame:
    """``pairs`` (x, y) without those that the sets' sketches rule out."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("one", "two", "sizes"))
            yield batch.loc[[rule.allows(least_difference(one, two), sizes) for one, two, sizes in zip(*columns, strict=True)], ["x", "y"]]

    left, right = (found.select(F.col("doc_id").alias(key), F.col("sketch").alias(side), F.col("n").alias(size)) for key, side, size in (("x", "one", "n"), ("y", "two", "m")))
    sketched = pairs.join(right, "y").join(left, "x").select("x", "y", "one", "two", (F.col("n") + F.col("m")).alias("sizes"))
    return sketched.mapInPandas(compare, "x bigint, y bigint")


def links(pairs: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """The rows of ``pairs`` (x, y) whose sets really link.

    Only the documents that occur in a pair are read for their sets.
    """
    spark = pairs.sparkSession

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(rule.words)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grams": [shingler.shingles(text).tobytes() for text in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                one, two = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
                both = np.concatenate([one, two])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= rule.percent * (len(both) - common))
            yield batch.loc[linked, ["x", "y"]]

    paired = pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    possible, _ = screened(docs.select("doc_id", "text"), F.col("doc_id"), paired, F.col("doc_id"))
    texts = stored_copy(spark, possible.join(paired, "doc_id", "left_semi").mapInPandas(grams, "doc_id bigint, grams binary"), "ngram-texts")
    left, right = (texts.select(F.col("doc_id").alias(key), F.col("grams").alias(side)) for key, side in (("x", "left"), ("y", "right")))
    compared = pairs.join(right, "y").join(left, "x").select("x", "y", "left", "right").mapInPandas(compare, "x bigint, y bigint")
    linked = stored_copy(spark, compared, "ngram-links")
    discard(texts)
    return linked


def components(edges: DataFrame, known: DataFrame | None) -> DataFrame:
    """(doc_id, component): the smallest id reachable from every document that
    ``edges`` (x, y) or earlier components ``known`` (doc_id, component) name.

    Every round gives a node the smallest label among its neighbours and
    then its label's label, until nothing changes.
    """
    spark = edges.sparkSession
    edges = edges if known is None else edges.union(known)
    both = edges.union(edges.select(*reversed(edges.columns)))
    both = stored_copy(spark, both.toDF("doc_id", "other").distinct(), "ngram-edges")
    labels = stored_copy(spark, both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("component")), "ngram-labels")
    while True:
        near = both.join(labels.withColumnRenamed("doc_id", "other"), "other").groupBy("doc_id").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "doc_id").select("doc_id", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("doc_id").alias("next"), F.col("component").alias("further"))
        after = stored_copy(spark, stepped.join(jump, "next").select("doc_id", F.least("next", "further").alias("component"), (F.col("component") != F.least("next", "further")).alias("moved")), "ngram-labels")
        labels = after.select("doc_id", "component")
        if after.where("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, rule: Rule = Rule(), hub_rounds: int = 2) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links reach).

    Null and empty texts have no n-grams and link with nothing; equal sets
    always link. Repeated rows give repeated results. An empty table gives an
    empty result; extra columns are ignored.
    """
    spark = docs.sparkSession
    found = stored_copy(spark, prefixes(docs, rule), "ngram-prefixes")
    met = shared_members(found, rule)

    def may_link(n: Column, left: Column, m: Column, other_left: Column) -> Column:
        """False for sizes too far apart, and where the first shared n-gram
        comes so late that what follows cannot overlap enough."""
        overlap = (100 + rule.percent) * F.least(left, other_left) >= rule.percent * (n + m)
        return overlap & (100 * F.least(n, m) >= rule.percent * F.greatest(n, m))

    with_hub = may_link(F.col("n"), F.col("left"), F.col("hub.n"), F.col("hub.left"))
    pairs = met.where((F.col("doc_id") != F.col("hub.doc_id")) & with_hub).select(F.col("hub.doc_id").alias("x"), F.col("doc_id").alias("y"))
    labels = tried = open_members = None
    # Two members are done with once they are compared.
    crowded = met.where(F.col("members") > 2).drop("hub", "members")
    for turn in range(1, hub_rounds + 2):
        pairs = pairs.distinct() if tried is None else pairs.distinct().join(tried, ["x", "y"], "left_anti")
        pairs = stored_copy(spark, pairs, "ngram-pairs")
        tried = pairs if tried is None else tried.union(pairs)
        if open_members is not None:
            discard(open_members)
        linked = links(stored_copy(spark, possible_links(pairs, found, rule), "ngram-possible"), docs, rule)
        if not linked.isEmpty():
            labels = components(linked, labels)
        if turn > hub_rounds:
            break
        component = F.col("doc_id") if labels is None else F.coalesce("component", "doc_id")
        placed = (crowded if labels is None else crowded.join(labels, "doc_id", "left")).withColumn("component", component)
        # The hub is a member of the bucket's first component, another one each turn.
        draw = F.xxhash64("doc_id", F.lit(turn)).alias("draw")
        hub = F.min(F.struct("component", draw, "doc_id", "n", "left")).alias("hub")
        hubs = placed.groupBy("bucket").agg(hub, F.max("component").alias("last")).where(F.col("hub.component") != F.col("last")).drop("last")
        open_members = stored_copy(spark, placed.join(hubs, "bucket").where(F.col("component") != F.col("hub.component")), "ngram-open")
        if open_members.isEmpty():
            break
        if turn < hub_rounds:
            pairs = open_members.where(with_hub).select(F.col("hub.doc_id").alias("x"), F.col("doc_id").alias("y"))
        else:
            # What no hub joined is compared with every member elsewhere.
            others = placed.select("bucket", F.col("doc_id").alias("x"), F.col("n").alias("m"), F.col("left").alias("other_left"), F.col("component").alias("elsewhere"))
            apart = (F.col("elsewhere") != F.col("component")) & ((F.col("elsewhere") == F.col("hub.component")) | (F.col("x") < F.col("doc_id")))
            pairs = open_members.join(others, "bucket").where(apart & may_link(F.col("n"), F.col("left"), F.col("m"), F.col("other_left"))).select("x", F.col("doc_id").alias("y"))
    same = found.where(F.col("n") > 0).groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"))
    if labels is not None:
        same = same.join(labels.withColumnRenamed("doc_id", "first"), "first", "left")
    classed = same.select("n", "a", "b", (F.col("first") if labels is None else F.coalesce("component", "first")).alias("component_id"))
    return found.join(classed, ["n", "a", "b"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_class(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate class."""
    later = near_duplicates(docs, rule).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return without_ids(docs, stored_copy(docs.sparkSession, later, "ngram-later"))


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: four-word n-grams, 85 percent."""
    return near_duplicates(read_documents(spark, data_dir), Rule(words=4, percent=85))
