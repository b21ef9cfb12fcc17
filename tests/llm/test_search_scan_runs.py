"""Lexical search, secret scan and periodic runs against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from revrisk.llm import lexical_search
from revrisk.llm.lexical_search import TERM, rank_documents
from revrisk.llm.periodic_runs import collapse, periodic_runs
from revrisk.llm.secret_scan import BASE62, KINDS, find_secrets
from revrisk.llm.text import LOWER, UPPER
from tests.llm.conftest import SCHEMA, documents, prose

SMALL = str.maketrans(UPPER, LOWER)


def brute_ranks(items: list[tuple[int | None, str | None]], texts: list[str | None], k: int) -> set[tuple]:
    terms = [Counter(re.findall(TERM, (t or "").translate(SMALL))) for t in texts]
    n_docs, n_terms = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(re.findall(TERM, (text or "").translate(SMALL)))
    rows = set()
    for item, words in wanted.items():
        scores = []
        for doc, found in enumerate(terms):
            m = 100 - 50 + 50 * sum(found.values()) * n_docs // n_terms
            df = {w: sum(w in t for t in terms) for w in words if w in found}
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * found[w] // (1000 * found[w] + 20 * m)) for w in df)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("chars", [2**20, 200])
def test_ranked_documents_match_brute_force(spark, monkeypatch, odd_texts, odd_documents, no_documents, chars):
    monkeypatch.setattr(lexical_search, "AUTOMATON_CHARS", chars)
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", 20)
    items = [(1, prose(1, 5)), (2, "größe ÄÖ 漢字 one, ONE co-be"), (2, "other words"), (3, None), (4, " .,"), (None, prose(12, 60)), (5, "absentword")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for k in (3, 50):
        ranked = rank_documents(benchmark, odd_documents, k).collect()
        assert {tuple(r) for r in ranked} == brute_ranks(items, odd_texts, k) and len({(r["item_id"], r["rank"]) for r in ranked}) == len(ranked)
    assert rank_documents(benchmark, no_documents).count() == rank_documents(benchmark.limit(0), odd_documents).count() == 0


def with_checksum(prefix: str, body: str) -> str:
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return prefix + body + digits


def test_secrets_match_plain_patterns(spark, odd_texts, no_documents):
    draw = random.Random(4)
    # All credentials here are made up for the test; the wallet key is a published example.
    token, package = with_checksum("ghp_", "made1up2for3the4test5only6abcd"), with_checksum("npm_", "A" * 30)
    wallet = "xprv9s21ZrQH143K3QTDL4LXw2F7HEK3wJUD2nW2nRk4stbPy6cq3jPPqjiChkVvvNKmPGJxWUtg6LnF5kejMRNNU3TGtRBeJgk33yuGBxrMPHi"
    pieces = ["Token", "secret", ":", " = ", '"', "'", "é", "漢", "api_key", "APIKEY", "password=", "AKIA", "AKIAABCDEFGHIJKL", "ſecret=abcdefghij", "0af" * 11, "f" * 31, "abc", "ABCDEFGH123", "\n", " ", "secret: 12345678"]
    texts = [*odd_texts, *("".join(draw.choices(pieces, k=40)) for _ in range(200))]
    texts += [f"é {token}, {package} {wallet}.", f"{token[:-1]}x {token}9 {package[:9]}B{package[10:]} {wallet[:-1]}j"]
    rows = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(spark.createDataFrame(documents(texts), SCHEMA)).collect()}
    order = [kind.name for kind in KINDS]
    for i, text in enumerate(texts[:-2]):
        expected = [
            (name, m.start(), m.end())
            for name, pattern, least in (
                ("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
                ("access", r"(AKIA[A-Z0-9]+)", 16),
                ("hex", r"([0-9a-f]+)", 32),
            )
            for m in re.finditer(pattern, text or "")
            if len(m[1]) >= least
        ]
        assert rows[i] == sorted(expected, key=lambda s: (s[1], order.index(s[0])))
    assert rows[len(texts) - 2] == [("host_token", 2, 42), ("registry_token", 44, 84), ("wallet_key", 85, 196)]
    assert rows[len(texts) - 1] == []
    assert find_secrets(no_documents).count() == 0


def brute_runs(words: list[str], least: int = 12) -> tuple[list[tuple], str]:
    found, dropped = {}, set()
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i - period
            elif not same and start is not None:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = None
    for (start, length), period in found.items():
        dropped.update(range(start + period, start + length))
    return sorted((s, n, p) for (s, n), p in found.items()), " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_match_every_diagonal(spark, odd_texts, no_documents):
    draw = random.Random(6)
    texts = [t if len(t or "") < 10_000 else t[:3000] for t in odd_texts]
    for k in range(300):
        words = draw.choices("abcdefghij"[: 1 + k % 10], k=draw.randint(0, 90))
        at = draw.randint(0, len(words))
        period = 1 + draw.randint(0, len(words) - at) // 2
        texts.append(" ".join(words[:at] + [words[at + i % period] for i in range(len(words) - at)]))
    rows = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(documents(texts), SCHEMA).repartition(2)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        runs, collapsed = brute_runs(re.findall("[^ \t-\r]+", text or ""))
        assert ([tuple(r) for r in rows[i]["runs"]], rows[i]["collapsed"]) == (runs, collapsed)
    assert periodic_runs(no_documents).count() == 0


def test_one_word_repeated_throughout_a_long_text():
    runs, collapsed = collapse([b"la " * 50_000 + b"di " + b"la " * 50_000])
    assert sorted(map(tuple, runs[0].tolist())) == [(0, 50_000, 1), (50_001, 50_000, 1)]
    assert collapsed == [b"la di la"]
