"""Column expressions shared by the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from revrisk.functions.bands import risk_level, seller_segment, time_split, value_bucket
from revrisk.functions.geo import haversine_km
from revrisk.functions.times import day_diff, is_t_form, parse_time_text, readable_time_text
from revrisk.functions.zips import normalize_zip

__all__ = [
    "day_diff",
    "haversine_km",
    "is_t_form",
    "normalize_zip",
    "parse_time_text",
    "readable_time_text",
    "risk_level",
    "seller_segment",
    "time_split",
    "value_bucket",
]
