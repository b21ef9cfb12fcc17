"""Zip-prefix normalisation: the join key between addresses and geolocation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional fraction or exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def zip_as_integer(c: str | Column) -> Column:
    """Prefix text read as a decimal number and truncated to an integer;
    leading zeros vanish ('01037' and '1037.0' both give 1037). Null when the
    text is null, blank or not a number."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double").try_cast("bigint"))


def normalize_zip(c: str | Column) -> Column:
    """:func:`zip_as_integer`, with 0 for a missing or unreadable prefix."""
    return F.coalesce(zip_as_integer(c), F.lit(0).cast("bigint"))
