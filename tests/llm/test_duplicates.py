"""Duplicate operators against brute force on made-up documents."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np

from revrisk.llm import substring_dedup
from revrisk.llm.exact_dedup import build_directory, exact_duplicates
from revrisk.llm.line_dedup import remove_repeated_chunks
from revrisk.llm.ngram_join import Rule, least_difference, near_duplicates, one_of_each_class, sketch
from revrisk.llm.substring_dedup import remove_repeated_passages
from revrisk.llm.text import LOWER, UPPER

WORD = re.compile("[^ \t-\r]+")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(UPPER, LOWER))


def test_exact_groups(odd_documents, odd_texts, no_documents):
    rows = {r["doc_id"]: r for r in exact_duplicates(odd_documents).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        same = [j for j, other in enumerate(odd_texts) if lower(other) == lower(text)]
        expected = (max(same), len(same), i == max(same), hashlib.sha256(lower(text).encode()).hexdigest())
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"], rows[i]["text_sha256"]) == expected
    assert exact_duplicates(no_documents).count() == 0


def test_directory_doubles_only_overfull_buckets(spark):
    keys = spark.createDataFrame([(i,) for i in range(8)] + [(-1,)], "key bigint")
    buckets = build_directory(keys, capacity=8)
    assert sorted(buckets) == [(1, 0), (1, 1)]


def brute_components(texts: list[str | None], rule: Rule) -> tuple[dict[int, int], dict[int, int]]:
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        n = min(rule.words, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in sets}
    for i, j in combinations(sets, 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= rule.percent * (len(sets[i]) + len(sets[j]) - both):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = {k: new if v == old else v for k, v in label.items()}
    return label, {i: len(s) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark, odd_texts, no_documents):
    from tests.llm.conftest import SCHEMA, documents, prose

    chain = prose(90, 120).split()
    # Each text differs from the one before by a few words, the last from the first by many.
    steps = [" ".join([*(f"new{k}" for k in range(4 * i)), *chain[4 * i :]]) for i in range(8)]
    texts = [*odd_texts, *steps]
    docs = spark.createDataFrame(documents(texts), SCHEMA).repartition(3)
    for rule in (Rule(), Rule(words=4, percent=85)):
        label, sizes = brute_components(texts, rule)
        found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicates(docs, rule).collect()}
        assert found == {i: (label[i], sizes[i]) for i in label}
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(brute_components(texts, Rule())[0].values()))
    assert near_duplicates(no_documents).count() == 0


def test_sketches_never_overstate_the_difference():
    draw = np.random.default_rng(3)
    pool = draw.integers(0, 2**64, 3000, dtype=np.uint64)
    for size, other, shared in ((1, 1, 0), (1, 70, 1), (64, 65, 60), (1000, 900, 850), (1000, 1100, 0), (2000, 40, 40)):
        one, two = pool[:size], pool[size - shared : size - shared + other]
        different = len(np.setxor1d(one, two))
        assert least_difference(sketch(one), sketch(two)) <= different
    assert least_difference(sketch(pool[:1000]), sketch(pool[:1000])) == 0
    assert not Rule().allows(least_difference(sketch(pool[:1000]), sketch(pool[1000:2000])), 2000)
    # 8 of 10 n-grams shared: 2 of 18 are in one set only.
    assert Rule().allows(2, 18) and not Rule().allows(3, 18)


def without_repeated_lines(texts: list[str | None]) -> list[str | None]:
    """Texts without the lines of any two neighbouring lines that occurred before."""
    first, result = {}, []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        worded = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for start, end in zip(worded, worded[1:]):
            doc, last = first.setdefault("\n".join(lines[start : end + 1]), (i, end))
            if doc != i or start > last:
                gone |= set(range(start, end + 1))
        result.append(None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone))
    return result


def test_later_copies_of_lines_go(spark, odd_documents, odd_texts, no_documents):
    from tests.llm.conftest import SCHEMA, documents

    cut = remove_repeated_chunks(odd_documents)
    assert [r["text"] for r in sorted(cut.collect())] == without_repeated_lines(odd_texts)
    assert cut.columns == [*odd_documents.columns, "removed_chunks"]
    assert remove_repeated_chunks(no_documents).count() == 0
    few = ["a\na\na", "b\nb\nb\nb\nb", "c\n\nd\n", "x\nc\n\nd\n\ny", "c\nd", "d\n\nc"]
    rows = sorted(remove_repeated_chunks(spark.createDataFrame(documents(few), SCHEMA)).collect())
    assert [r["text"] for r in rows] == without_repeated_lines(few) == ["a\na\na", "b\nb", "c\n\nd\n", "x\n\ny", "c\nd", "d\n\nc"]


def test_short_passages_go_whole_from_different_texts(spark):
    from tests.llm.conftest import SCHEMA, documents, prose

    texts, expected = [], []
    for k in range(12):
        passage = prose(200 + k, 18, 2 + k % 4)
        for copy in range(2):
            before, after = prose(300 + 2 * k + copy, 12, 3), prose(400 + 2 * k + copy, 12, 3)
            texts.append(f"{before}\n{passage}\n{after}")
            expected.append(f"{before}\n{after}" if copy else texts[-1])
    rows = sorted(remove_repeated_chunks(spark.createDataFrame(documents(texts), SCHEMA)).collect())
    assert [r["text"] for r in rows] == expected
    assert [r["removed_chunks"] for r in rows] == [0, 1] * 12


def test_repeated_passages_go_with_their_offsets(spark, no_documents):
    from tests.llm.conftest import SCHEMA, documents, prose

    passage = prose(70, 20) + " " + prose(71, 35)
    texts = [prose(1, 30) + "\n" + passage + "\n" + prose(2, 30), prose(3, 30) + " " + passage + " " + prose(4, 30), prose(5, 50) + "\nShort line.", "Short line.\n" + prose(6, 9), None, ""]
    rows = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(documents(texts), SCHEMA)).collect()}
    assert passage in rows[0]["text"] and passage not in rows[1]["text"]
    (span,) = rows[1]["removed"]
    assert texts[1][span["start"] : span["end"]].strip() == passage
    assert all(rows[i]["text"] == texts[i] and not rows[i]["removed"] for i in (0, 2, 3, 4, 5))
    assert remove_repeated_passages(no_documents).count() == 0


def test_repeated_passages_go_up_to_their_edges(spark):
    from tests.llm.conftest import SCHEMA, documents, prose

    texts, expected = [], []
    for k in range(10):
        # The passage starts and ends within sentences and holds one whole sentence at most.
        passage = (prose(500 + k, 22) + " " + prose(520 + k, 8 * (k % 2) + 1) + " " + prose(540 + k, 24)).rstrip(".")
        for copy in range(2):
            before, after = prose(600 + 2 * k + copy, 40).rstrip("."), prose(700 + 2 * k + copy, 40)
            texts.append(f"{before} {passage.upper() if copy else passage} {after}")
            expected.append(f"{before} {after}" if copy else texts[-1])
    short = prose(800, 29)
    texts += [f"{prose(801, 20)} {short} {prose(802, 20)}", f"{prose(803, 20)}\n{short}\n{prose(804, 20)}", "la " * 59, "la " * 61]
    expected += [*texts[-4:-2], "la " * 59, ""]
    rows = sorted(remove_repeated_passages(spark.createDataFrame(documents(texts), SCHEMA)).collect())
    assert [r["text"] for r in rows] == expected


def test_words_start_after_any_white_space():
    texts = ["", "  ", "a", "\tone  two\u3000three\x1cfour\u00a0\n", "\U0001f600 \u200b x\ud800 y"]
    for text in texts:
        starts = [m.start() for m in re.finditer(r"\S+", text)]
        assert substring_dedup.word_starts(text, substring_dedup.printed_kinds()).tolist() == [*starts, len(text)]


def test_windows_are_represented_by_their_first_smallest_part():
    hashes = np.random.default_rng(5).integers(0, 3, 80).astype(np.uint64)  # with many equal parts
    for size in range(1, 31):
        parts, chosen = substring_dedup.window_parts(hashes, size)
        choices = size - (size + 1) // 2 + 1
        assert chosen.tolist() == [at + int(np.argmin(parts[at : at + choices])) for at in range(len(hashes) - size + 1)]


def test_few_windows_are_counted_one_by_one(spark, monkeypatch):
    """A passage that most texts share is hot; windows that share its slot by chance are not."""
    from tests.llm.conftest import SCHEMA, documents, prose

    common, other = prose(900, 40), prose(901, 40)
    texts = [f"{prose(910 + k, 12)} {common if k % 4 else other} {prose(930 + k, 12)}" for k in range(16)] + [None, ""]
    docs = spark.createDataFrame(documents(texts), SCHEMA)
    found = []
    for slots, share in ((2**16, 0.001), (2**16, 0.02), (2, 0.02), (1, 1.0)):
        monkeypatch.setattr(substring_dedup, "HOT_SLOTS", slots)
        monkeypatch.setattr(substring_dedup, "HOT_SHARE", share)
        found.append(sorted(remove_repeated_passages(docs).collect()))
    assert [common in (r["text"] or "") for r in found[0]].count(True) == 1
    assert [other in (r["text"] or "") for r in found[0]].count(True) == 1
    assert all(rows == found[0] for rows in found)
