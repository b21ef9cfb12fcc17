"""Parsing of time text as exported: value by value, never failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: a date, or a date and time separated by a space or 'T',
# optionally with fractional seconds. Nothing else is a readable time.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: str | Column) -> Column:
    """Text to ``timestamp_ntz``; blank, junk or impossible values give null.

    A value already typed as a timestamp should not be passed here.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def readable_time_text(c: str | Column) -> Column:
    """True when the text parses under :func:`parse_time_text`."""
    return parse_time_text(c).isNotNull()


def is_t_form(c: str | Column) -> Column:
    """True for readable text with 'T' between date and time."""
    text = F.trim(_col(c).cast("string"))
    return readable_time_text(c) & (F.substring(text, 11, 1) == F.lit("T"))


def day_diff(later: str | Column, earlier: str | Column) -> Column:
    """Signed whole calendar days from ``earlier``'s date to ``later``'s date."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("bigint")
