"""Banding rules: time split, risk level, seller experience and order value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_END = dt.datetime(2018, 7, 1)
VALIDATION_END = dt.datetime(2018, 9, 1)

# Probability bands of the response: low below 0.3, medium below 0.6, else high.
RISK_LOW_BELOW = 0.3
RISK_MEDIUM_BELOW = 0.6

# Order value bands, each closed on the left.
VALUE_BUCKETS = (("0-50", 50.0), ("50-100", 100.0), ("100-250", 250.0), ("250-500", 500.0))
VALUE_TOP_BUCKET = "500+"


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def time_split(purchase: Column, train_end: dt.datetime = TRAIN_END, validation_end: dt.datetime = VALIDATION_END) -> Column:
    """'train' before ``train_end``, 'validation' before ``validation_end``,
    else 'test'; null for a null purchase time."""
    return (
        F.when(purchase < _ts_literal(train_end), F.lit("train"))
        .when(purchase < _ts_literal(validation_end), F.lit("validation"))
        .when(purchase.isNotNull(), F.lit("test"))
    )


def risk_level(probability: Column) -> Column:
    return (
        F.when(probability < RISK_LOW_BELOW, F.lit("low"))
        .when(probability < RISK_MEDIUM_BELOW, F.lit("medium"))
        .when(probability.isNotNull(), F.lit("high"))
    )


def seller_segment(volume: Column) -> Column:
    """Seller experience from the number of earlier orders."""
    return (
        F.when(volume <= 0, F.lit("cold_start"))
        .when(volume <= 9, F.lit("1-9"))
        .when(volume <= 99, F.lit("10-99"))
        .when(volume.isNotNull(), F.lit("100+"))
    )


def value_bucket(value: Column) -> Column:
    expr = None
    for label, upper in VALUE_BUCKETS:
        expr = F.when(value < upper, F.lit(label)) if expr is None else expr.when(value < upper, F.lit(label))
    return expr.when(value.isNotNull(), F.lit(VALUE_TOP_BUCKET))
