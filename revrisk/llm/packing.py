"""Pack documents into fixed-length token sequences with related neighbours.

Documents are tokenized once and spread over shards by their most telling
token, so that related ones share a shard. Each shard keeps a BM25 inverted
index over the tokens of a bounded block of documents. A seed document asks
it for its nearest unused neighbours, which fill the window in order; the
document that crosses the window's end is cut there and seeds the next one.

Token statistics cover all documents. A shard's last, partly filled window is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revrisk.llm.text import read_documents, summed_counts
from revrisk.sources.sinks import stored_copy

WINDOW = 4096
SEPARATOR = 2
VOCABULARY_FILE = "word_bpe_49k.json"
K1, B = 1.2, 0.75
QUERY_TERMS = 12
TEXTS_AT_ONCE = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BLOCK_TOKENS = 2_000_000
SHARD_TOKENS = 4_000_000

# Letters that any tokenizer which lower-cases and joins letters treats as one
# run, and the marks that may follow a word as another. An apostrophe is not
# among them, since tokenizers cut words like "don't" in their own ways.
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:-@\[-`{-~]*"
SIMPLE_WORD = f"^(?P<letters>{LETTERS})(?P<marks>{MARKS})$"
RUN = re.compile(f"{LETTERS}|{MARKS}")


def byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokens(dict):
    """Token ids of white-space separated words, as bytes of uint32.

    The tokenizer treats such words independently, so a text's ids are those
    of its words in a row. Simple words are looked up as lower-case letters and
    the marks after them, which skips the tokenizer's normalisation, as long as
    the first ``trial`` of them give what the whole tokenizer gives. Up to
    ``capacity`` runs and other words are kept.
    """

    def __init__(self, vocabulary: str, capacity: int = 400_000, trial: int = 300):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.capacity, self.trial, self.plain = capacity, trial, True
        self.characters = byte_characters()

    def whole(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def run(self, run: str) -> bytes:
        spelled = run if run.isascii() else run.encode().decode("latin-1").translate(self.characters)
        ids = [token.id for token in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        found = self.run(word) if self.plain and RUN.fullmatch(word) else self.whole(word)
        if len(self) < self.capacity:
            self[word] = found
        return found

    def try_simple(self, words: pa.Array, letters: pa.Array, marks: pa.Array) -> None:
        """Compare the first simple words with the whole tokenizer."""
        tried = [x.drop_null().slice(0, self.trial).to_pylist() for x in (pc.if_else(letters.is_valid(), words, None), letters, marks)]
        self.trial -= len(tried[0])
        self.plain = all(self.run(run) + self.run(after) == self.whole(word) for word, run, after in zip(*tried, strict=True))
        if not self.plain:
            self.clear()

    def looked_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word; equal ones are looked up once."""
        found = words.dictionary_encode()
        return pa.array([self[word] for word in found.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary()).take(found.indices)

    def of_words(self, words: pa.Array) -> pa.Array:
        if self.plain:
            parts = pc.extract_regex(words, SIMPLE_WORD)
            # Of a word that is not simple, both parts are null.
            letters, marks = (pc.if_else(parts.is_valid(), pc.struct_field(parts, name), None) for name in ("letters", "marks"))
            letters = pc.utf8_lower(letters)
            if self.trial:
                self.try_simple(words, letters, marks)
        if not self.plain:
            return self.looked_up(words)
        nothing = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(self.looked_up(pc.coalesce(letters, words)), self.looked_up(pc.fill_null(marks, "")), nothing)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text its ids and the separator that ends every document.

        Each distinct word of ``texts`` is looked up once. Words end at the
        six ASCII white-space characters only.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        found = words.flatten().dictionary_encode()
        tokens = self.of_words(found.dictionary).take(found.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, tokens), pa.scalar(b"", pa.large_binary()))
        return [np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(SEPARATOR)) for ids in joined.to_pylist()]


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The words that a Python worker knows, kept from task to task."""
    return WordTokens(vocabulary)


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens and ids, two bytes each if the vocabulary allows."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = id_type(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what this worker's earlier tasks left
        words = word_tokens(shared.value)
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            found = words.ids(batch["text"])
            lengths = pa.array([len(ids) for ids in found], pa.int64())
            stored = pa.array([ids.astype(width).tobytes() for ids in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), lengths, stored], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary")


def vocabulary_size(vocabulary: str) -> int:
    return Tokenizer.from_str(vocabulary).get_vocab_size()


def id_type(vocabulary: str) -> str:
    return "<u2" if vocabulary_size(vocabulary) <= 2**16 else "<u4"


class Block:
    """A BM25 inverted index over a bounded number of documents."""

    def __init__(self, docs: list[tuple[int, np.ndarray]], idf: np.ndarray, mean_length: float):
        self.docs = docs
        self.unused = np.ones(len(docs), dtype=bool)
        found = [np.unique(ids, return_counts=True) for _, ids in docs]
        self.starts = np.cumsum([0, *(len(terms) for terms, _ in found)])
        self.terms = np.concatenate([terms for terms, _ in found])
        times = np.concatenate([n for _, n in found]).astype(np.float32)
        owner = np.repeat(np.arange(len(docs), dtype=np.int32), np.diff(self.starts))
        length = np.array([len(ids) for _, ids in docs], dtype=np.float32)[owner]
        self.weights = idf[self.terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(self.terms, kind="stable")
        self.owners, self.by_term = owner[order], self.weights[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(len(idf) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents by falling BM25 score for the seed's top terms."""
        own = slice(self.starts[seed], self.starts[seed + 1])
        best = self.terms[own][np.argsort(-self.weights[own], kind="stable")[:QUERY_TERMS]]
        scores = np.zeros(len(self.docs), dtype=np.float32)
        for first, last in zip(self.lists[best], self.lists[best.astype(np.int64) + 1], strict=True):
            scores[self.owners[first:last]] += self.by_term[first:last]
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]


class Windows:
    """Fills sequences of ``WINDOW`` tokens and lists the pieces in them."""

    def __init__(self, first_id: int):
        self.sequence, self.filled = first_id, 0
        self.open: list[tuple] = []
        self.pieces: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> bool:
        """Append a document, cutting it at window ends; True if it crossed one."""
        start, crossed = 0, False
        while start < len(ids):
            length = min(WINDOW - self.filled, len(ids) - start)
            self.open.append((doc_id, start, length, ids))
            start, self.filled = start + length, self.filled + length
            if self.filled == WINDOW:
                self.close(WINDOW)
                crossed = True
        return crossed

    def close(self, size: int) -> None:
        """End a sequence after its first ``size`` tokens."""
        offset, rest = 0, []
        for doc_id, start, length, ids in self.open:
            taken = min(length, size - offset)
            if taken:
                piece = ids[start : start + taken].astype("<u4")
                self.pieces.append((doc_id, start, taken, zlib.crc32(piece.tobytes()), len(ids), self.sequence, offset))
                offset += taken
            if taken < length:
                rest.append((doc_id, start + taken, length - taken, ids))
        self.open, self.filled = rest, self.filled - size
        self.sequence += 1

    def finish(self) -> None:
        while self.filled:
            self.close(1 << (self.filled.bit_length() - 1))

    def taken(self) -> pd.DataFrame:
        done, self.pieces = self.pieces, []
        return pd.DataFrame(done, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def fill(block: Block, windows: Windows) -> None:
    """Put all documents of ``block`` into windows, related ones together."""
    seed = 0
    while block.unused.any():
        if not block.unused[seed]:
            seed = int(np.argmax(block.unused))
        block.unused[seed] = False
        crossed = windows.add(*block.docs[seed])
        near = block.neighbours(seed)
        while not crossed and len(near):
            seed, near = int(near[0]), near[1:]
            block.unused[seed] = False
            crossed = windows.add(*block.docs[seed])
        if crossed and windows.filled and len(near := block.neighbours(seed)):
            # The cut document's rest opens the next window; its neighbours follow.
            seed = int(near[0])


def pack(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per piece of a document in a sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. ``vocabulary`` is the JSON text of a tokenizer. Null text counts
    as empty: such a document is its separator alone. Repeated rows are packed
    each; an empty table gives an empty result; extra columns are ignored.
    """
    spark = docs.sparkSession
    before = spark.conf.get(BATCH_ROWS)
    # Executor and Python worker each hold whole batches of texts.
    spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)
    try:
        stored = stored_copy(spark, tokenized(docs, vocabulary), "packing-tokens")
    finally:
        spark.conf.set(BATCH_ROWS, before)
    n_docs, n_tokens = stored.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    size, width = vocabulary_size(vocabulary), id_type(vocabulary)

    def document_counts(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(size, dtype=np.uint32)
        for batch in batches:
            for ids in batch["ids"]:
                counts[np.unique(np.frombuffer(ids, dtype=width))] += 1
        return counts

    counts = summed_counts(stored.select("ids"), document_counts, slices=4).astype(np.float64)
    idf = np.log1p((n_docs - counts + 0.5) / (counts + 0.5)).astype(np.float32) if n_docs else np.zeros(size, dtype=np.float32)
    mean_length = n_tokens / max(n_docs, 1)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            topics = []
            for ids in batch["ids"]:
                terms, times = np.unique(np.frombuffer(ids, dtype=width), return_counts=True)
                topics.append(int(terms[np.argmax(times / (times + K1) * idf[terms])]))
            # A topic's documents are at most as many as contain its token.
            spread = 1 + (counts[topics] * mean_length // SHARD_TOKENS).astype(np.int64)
            yield batch.assign(topic=topics, part=batch["doc_id"].to_numpy() % spread)

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(TaskContext.get().partitionId() << 32)
        waiting: list[tuple[int, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True):
                waiting.append((doc_id, np.frombuffer(ids, dtype=width)))
                tokens += len(waiting[-1][1])
                if tokens >= BLOCK_TOKENS:
                    fill(Block(waiting, idf, mean_length), windows)
                    waiting, tokens = [], 0
                    yield windows.taken()
        if waiting:
            fill(Block(waiting, idf, mean_length), windows)
        windows.finish()
        yield windows.taken()

    routed = stored.mapInPandas(route, "doc_id bigint, n_tokens bigint, ids binary, topic int, part bigint")
    shards = max(1, round(n_tokens / SHARD_TOKENS))
    spread = routed.repartition(shards, "topic", "part").sortWithinPartitions("topic", "doc_id")
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return spread.select("doc_id", "ids").mapInPandas(shard, schema)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file of ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    return pack(read_documents(spark, data_dir), read_vocabulary())
