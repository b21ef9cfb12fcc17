"""Find credentials in texts.

One Aho-Corasick automaton finds every place where a keyword or key prefix
stands; regular expressions are then tried only there, anchored. Keys whose
format carries a checksum count only if it is right, so look-alikes stay out.
Long runs of hex digits have no keyword: they are sought near places where
every eighth character is a hex digit several times in a row.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrisk.llm.text import LOWER, UPPER, read_documents, slices

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_matches(token: bytes) -> bool:
    """True if the last 6 characters are the CRC-32, in base 62, of the 30 before."""
    crc, digits = zlib.crc32(token[-36:-6]), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits.encode() == token[-6:]


def base58_matches(key: bytes) -> bool:
    """True if the last 4 of the 82 bytes are those that a double SHA-256 of
    the 78 before starts with."""
    number = 0
    for character in key.decode():
        number = 58 * number + BASE58.index(character)
    if number >> 8 * 82:
        return False
    data = number.to_bytes(82, "big")
    return sha256(sha256(data[:78]).digest()).digest()[:4] == data[78:]


@dataclass(frozen=True)
class Kind:
    """A kind of secret: where to look for it and what counts.

    ``valid`` judges a match; one that fails still takes up its characters.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    valid: Callable[[re.Match[bytes]], bool]


KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
        lambda m: len(m[2]) >= 8,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Kind("hex", (), re.compile(rb"[0-9a-f]{32,}"), lambda m: True),
    # Personal, OAuth, user-to-server, server-to-server and refresh tokens of a code host.
    Kind("host_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[opsur]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_matches(m[0])),
    Kind("registry_token", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_matches(m[0])),
    # Extended private keys of wallets.
    Kind("wallet_key", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"), lambda m: base58_matches(m[0])),
)
HEX = next(i for i, kind in enumerate(KINDS) if not kind.keywords)
STRIDE = 8
# A run of 32 holds at least four of every eighth characters.
SPACED_HEX = re.compile(rb"[0-9a-f]{4,}")
SMALL = bytes.maketrans(UPPER.encode(), LOWER.encode())

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def keyword_automaton() -> ahocorasick.Automaton:
    """Outputs the kind's number and the keyword's length."""
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def secrets_in(text: bytes, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Start, kind and end of every secret in UTF-8 ``text``, in order, with
    places counted in characters."""
    found, taken = [], [0] * len(KINDS)
    # Characters beyond ASCII take part as bytes, which no pattern matches.
    for last, (kind, length) in keywords.iter(text.translate(SMALL).decode("latin-1")):
        start = last + 1 - length
        if start >= taken[kind] and (match := KINDS[kind].pattern.match(text, start)):
            taken[kind] = match.end()
            if KINDS[kind].valid(match):
                found.append((start, kind, match.end()))
    for near in SPACED_HEX.finditer(text[::STRIDE]):
        # The neighbouring eighth characters are no hex digits, so no run crosses them.
        around = max(0, STRIDE * (near.start() - 1) + 1), STRIDE * near.end()
        found += [(match.start(), HEX, match.end()) for match in KINDS[HEX].pattern.finditer(text, *around)]
    if found and not text.isascii():
        before = np.cumsum(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80)
        found = [(int(before[start]) - 1, kind, int(before[end - 1])) for start, kind, end in found]
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its ``secrets``, an array of kind,
    start and end (exclusive) in characters, by start and then by kind.

    Secrets of one kind never overlap, those of different kinds may. Null and
    empty texts have none; long texts are searched whole; repeated rows are
    searched each; an empty table gives an empty result. Extra columns are
    ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            spans = [[{"kind": KINDS[kind].name, "start": start, "end": end} for start, kind, end in secrets_in(text or b"", keywords)] for text in texts]
            kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "secrets"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc_id}, secrets {SPANS}")


def of_kinds(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def listed(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the three kinds that
    need no checksum, and all spans."""
    secrets = F.col("secrets")
    plain = ("assign", "access", "hex")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[F.size(of_kinds(secrets, kind)).cast("bigint").alias(f"n_{kind}") for kind in plain],
        F.sha2(listed(of_kinds(secrets, *plain)), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )
