"""Find stretches of text that repeat themselves at once, and collapse them.

A run is a stretch of words in which every word equals the one ``period``
places before, with room for the period twice. Comparing a text with itself at
one distance (a lag) is a diagonal of its self-comparison matrix; a run is a
long enough series of matches on one diagonal.

The matrix is never filled. Only the earlier occurrences of a word within
reach open a diagonal, and only for words at regular steps, with a few of
their neighbours: steps are half as long as the series that a run of that lag
needs, so none is missed, and texts of one word repeated thousands of times
stay at n log n. Match lengths then grow by powers of two until the diagonal
ends; it gives a run if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revrisk.llm.text import slices

SPREAD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit values."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def block_hashes(words: np.ndarray, longest: int, seed: int) -> list[np.ndarray]:
    """Hashes of all blocks of 1, 2, 4, ... words, up to ``longest``."""
    levels = [mixed(words.astype(np.uint64) + np.uint64(seed) * SPREAD)]
    while 2 ** len(levels) <= longest:
        half = 2 ** (len(levels) - 1)
        levels.append(mixed(levels[-1][:-half] * SPREAD + levels[-1][half:]))
    return levels


def occurrences(hashes: np.ndarray, places: np.ndarray, step: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of ``places`` whose block occurs at another one too; then every
    ``step``-th place with the distance to each earlier occurrence of its block
    that lies ``nearest`` to ``farthest`` before."""
    places = places[: np.searchsorted(places, len(hashes))]
    order = places[np.argsort(hashes[places], kind="stable")]
    new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)]
    repeated = ~(new & np.append(new[1:], True)[: len(new)])
    order, group = order[repeated], np.cumsum(new)[repeated]
    ranked = group * len(hashes) + order
    stepping = order % step == 0
    at, base = order[stepping], ranked[stepping]
    first = np.searchsorted(ranked, base - np.minimum(farthest, at))
    count = np.maximum(np.searchsorted(ranked, base - nearest, side="right") - first, 0)
    earlier = order[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
    at = np.repeat(at, count)
    return np.sort(order), at, at - earlier


def match_ends(levels: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the matches around ``at`` on the diagonal ``lag`` reach."""
    start, end = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        hashes, size = levels[level], 2**level
        for far, step, place in ((end, size, end), (start, -size, start - size)):
            inside = np.flatnonzero((place >= lag) & (place < len(hashes)))
            here = place[inside]
            far[inside] += step * (hashes[here] == hashes[here - lag[inside]])
    return start, end


def find_runs(words: np.ndarray, longest: int, least: int = 12, seed: int = 0) -> np.ndarray:
    """Start, length and smallest period of every run of ``least`` words or
    more, by start and period.

    ``words`` are numbers, equal where words are; those of different texts must
    differ, so that no run crosses from one to the next. ``longest`` is the
    length of the longest text.
    """
    levels = block_hashes(words, longest, seed)
    places, found = np.arange(len(words)), [np.zeros((0, 3), dtype=np.int64)]
    # A run of lag d needs max(d, least - d) matches: a block of half that size on a step lies within.
    for level in range(1, len(levels)):
        size = 2**level
        places, at, lag = occurrences(levels[level], places, size, 1 if level == 1 else 2 * size, 4 * size - 1)
        start, end = match_ends(levels, at, lag)
        length = end - start + lag
        keep = length >= np.maximum(least, 2 * lag)
        found.append(np.stack([start - lag, length, lag], axis=1)[keep])
    # Several places find the same run; multiples of its period match along the same stretch.
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]]
    if all(np.array_equal(words[s + p : s + n], words[s : s + n - p]) for s, n, p in runs.tolist()):
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return find_runs(words, longest, least, seed + 1)  # different blocks had the same hash


def repeats_itself(words: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, whether any four neighbouring words occur twice."""
    blocks = block_hashes(words, 4, 0)[-1] if len(words) > 3 else np.zeros(0, dtype=np.uint64)
    order = np.argsort(blocks)
    return np.bincount(text_of[order[1:][blocks[order[1:]] == blocks[order[:-1]]]], minlength=n_texts) > 0


def collapse(texts: list[bytes | None], least: int = 12) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and its words without those that only repeat."""
    found = [(text or b"").split() for text in texts]
    sizes = np.array([len(w) for w in found], dtype=np.int64)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    numbers = pa.array([word for words in found for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    words = numbers.astype(np.int64) * len(texts) + text_of
    runs, joined = [np.zeros((0, 3), dtype=np.int64)] * len(texts), [b" ".join(w) for w in found]
    candidates = repeats_itself(words, text_of, len(texts))
    if not candidates.any():
        return runs, joined
    inside = candidates[text_of]
    all_runs = find_runs(words[inside], int(sizes[candidates].max()), least)
    starts = np.cumsum(np.where(candidates, sizes, 0)) - np.where(candidates, sizes, 0)
    owner = text_of[inside][all_runs[:, 0]]
    for text in np.unique(owner).tolist():
        own = all_runs[owner == text] - (starts[text], 0, 0)
        change = np.zeros(sizes[text] + 1, dtype=np.int64)
        np.add.at(change, own[:, 0] + own[:, 2], 1)
        np.add.at(change, own[:, 0] + own[:, 1], -1)
        runs[text], joined[text] = own, b" ".join([found[text][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])
    return runs, joined


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """One row per document: doc_id, its ``runs`` (start, length and period in
    words, by start and period) and its ``collapsed`` text, of which each run
    keeps its first period, with single spaces between words.

    Null texts have no runs and collapse to an empty text; long texts are
    searched whole; repeated rows are searched each; an empty table gives an
    empty result. Extra columns are ignored. ``least`` must be 5 or more.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, joined = collapse(batch["text"].cast(pa.binary()).to_pylist(), least)
            flat = np.concatenate(runs)
            spans = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(ends, spans), pa.array(joined, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc_id}, runs {RUNS}, collapsed string")
