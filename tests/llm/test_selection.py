"""Mixing, sharding, packing and quality rules on made-up documents."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revrisk.llm.mixing import mixed_documents, mixing_plan, source_targets
from revrisk.llm.packing import VOCABULARY_FILE, WINDOW, WordTokens, pack, read_vocabulary
from revrisk.llm.quality_rules import judge, without_rejected
from revrisk.llm.sharding import shard_by_bytes

WORD = re.compile("[^ \t-\r]+")


def test_targets_share_the_excess_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 900), (None, 0)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # a is capped at 200; b and c share the other 2800 as 2 to 1.
    assert found == pytest.approx({"a": 200, "b": 2800 * 2 / 3, "c": 2800 / 3, None: 0})


def reshared(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing what capped sources leave until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left = {}, 1.5 * sum(sizes.values())
    while open_sources := [s for s in order if s not in targets]:
        level = left / sum(weights[s] for s in open_sources)
        capped = [s for s in open_sources if level * weights[s] > 2 * sizes[s]]
        for s in capped or open_sources:
            targets[s] = min(2 * sizes[s], level * weights[s])
            left -= targets[s]
    return targets


def test_targets_match_repeated_resharing(spark):
    draw = np.random.default_rng(8)
    cases = [{"a": 500, "b": 200, "c": 100}, dict.fromkeys("abcdef", 1000), {None: 0, "a": 0}]
    cases += [dict(zip([*"abcdefg", None], draw.choice([0, 100, 200, 500, 1000], 8).tolist())) for _ in range(12)]
    for sizes in cases:
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
        assert {r["source"]: r["target"] for r in rows} == pytest.approx(reshared(sizes))


def test_few_long_documents_do_not_miss_the_target(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "array('a', 'b')[cast(id % 2 AS int)] AS source", "repeat('word ', if(id % 60 < 2, 2000, 10)) AS text")
    plan = mixing_plan(docs).collect()
    for target in {r["target"] for r in plan}:
        taken = sum(r["size"] * r["copies"] for r in plan if r["target"] == target)
        assert taken == pytest.approx(target, abs=2500)
    assert max(r["copies"] for r in plan) <= 2


def test_mix_repeats_documents_as_planned(odd_documents, no_documents):
    plan = {r["doc_id"]: r for r in mixing_plan(odd_documents).collect()}
    mixed = mixed_documents(odd_documents)
    assert Counter(r["doc_id"] for r in mixed.collect()) == {i: r["copies"] for i, r in plan.items() if r["copies"]}
    assert mixed.columns == odd_documents.columns and max(r["copies"] for r in plan.values()) <= 2
    assert mixing_plan(no_documents).count() == 0


def test_shards_are_even_and_gapless(spark, odd_documents, odd_texts, no_documents):
    rows = shard_by_bytes(odd_documents, shards=3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        data = (odd_texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    assert len(rows) == len(odd_texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = spark.range(4000).selectExpr("id AS doc_id", "repeat(if(id % 3 = 0, 'same', cast(id AS string)), 9) AS text")
    sizes = Counter()
    for r in shard_by_bytes(copies).collect():
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert shard_by_bytes(no_documents).count() == 0


def test_pieces_give_every_token_once(odd_documents, odd_texts, no_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for i, t in enumerate(odd_texts)}
    ends, taken = defaultdict(int), defaultdict(int)
    pieces = pack(odd_documents, read_vocabulary()).collect()
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == taken[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        taken[r["doc_id"]] += r["length"]
        assert zlib.crc32(ids[r["doc_id"]][r["start"] : taken[r["doc_id"]]].tobytes()) == r["ids_crc32"]
    assert taken == {i: len(x) for i, x in ids.items()}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert all(n <= WINDOW and n & (n - 1) == 0 for n in ends.values())
    assert pack(no_documents, read_vocabulary()).count() == 0


@pytest.mark.parametrize("capacity", [3, 1000])
def test_word_lookup_gives_the_tokenizers_ids(odd_texts, capacity):
    texts = [*odd_texts, "don't É'S 123abc x.. \x1c\x85 ß İ ﬁ e\u0301", "\n two  spaces \x0b", "日本語 テスト, hello."]
    words = WordTokens(read_vocabulary(), capacity=capacity, trial=2)
    expected = [[*words.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for _ in range(2):
        assert [x.tolist() for x in words.ids(pa.array(texts))] == expected
    assert [x.tolist() for x in words.ids(pa.array(texts).slice(3, 5))] == expected[3:8]
    assert len(words) <= capacity and words.ids(pa.array([], pa.string())) == []


def test_simple_words_share_their_letters_and_skip_normalisation(monkeypatch):
    words = WordTokens(read_vocabulary(), trial=0)
    text = "Casa casa, CASA*** casa.&&&"
    expected = [*words.tokenizer.encode(text, add_special_tokens=False).ids, 2]
    monkeypatch.setattr(words, "whole", lambda word: pytest.fail(f"{word} was tokenized whole"))
    assert words.ids(pa.array([text]))[0].tolist() == expected
    assert sorted(words) == ["", "***", ",", ".&&&", "casa"]


def test_quality_counts(spark, odd_documents, odd_texts, no_documents):
    for r in judge(odd_documents).collect():
        text = odd_texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] <= (not r["base_failed"])
    assert without_rejected(odd_documents).columns == odd_documents.columns
    assert judge(no_documents).count() == 0
