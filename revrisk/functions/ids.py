"""Ids in half their bytes, for jobs that shuffle little besides ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_ID = "^[0-9a-f]{32}$"
ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")
PACKED, PLAIN = b"\x01", b"\x02"


def short_id(c: str) -> Column:
    """The id ``c`` as a shorter text that equals another one only if the ids
    are equal. 32 hex digits become their 16 bytes, which is not readable
    text; any other id only gets a mark. Null and '' stay."""
    packed, plain = F.concat(F.lit(PACKED), F.unhex(c)), F.concat(F.lit(PLAIN), F.col(c).cast("binary"))
    return F.when(F.col(c) == "", "").otherwise(F.when(F.col(c).rlike(HEX_ID), packed).otherwise(plain).cast("string"))


def full_id(c: str) -> Column:
    """The id that :func:`short_id` made ``c`` from."""
    raw = F.col(c).cast("binary")
    mark, rest = F.substring(raw, 1, 1), F.substring(raw, 2, 2**31 - 1)
    return F.when(mark == F.lit(PACKED), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def with_short_ids(table: DataFrame) -> DataFrame:
    """``table`` with the ids that name an order, customer, product or seller made short."""
    return table.withColumns({c: short_id(c) for c in ID_COLUMNS if c in table.columns})


def with_full_ids(table: DataFrame) -> DataFrame:
    """The table that :func:`with_short_ids` made ``table`` from."""
    return table.withColumns({c: full_id(c) for c in ID_COLUMNS if c in table.columns})
