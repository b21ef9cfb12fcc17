"""Documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string, n bigint, row int, component string"
SYLLABLES = "an be co du er fi go ha in ja ko lu me no pa ri so tu vi wo".split()


def prose(seed: int, words: int, lines: int = 1) -> str:
    draw = random.Random(seed)
    sentences = [" ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)) for _ in range(lines)]
    return "\n".join(s.capitalize() + "." for s in sentences)


def documents(texts: list[str | None]) -> list[tuple]:
    """Rows with extra columns whose names operators use themselves."""
    return [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], len(t or ""), "x", 7, 1, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    base = prose(1, 40, 6)
    near = base.replace(base.split()[50], "changed", 1)
    long = prose(2, 20_000)
    return [None, "", " \t\n", "one", base, base, base.upper(), near, long, long + " end", "\n".join([base] * 3), "Größe ÄÖ 漢字 🙂", *(prose(s, 60, 3) for s in range(10, 40))]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    return spark.createDataFrame(documents(odd_texts), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
