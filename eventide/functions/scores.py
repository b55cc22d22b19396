"""Model-score helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_sentiment(label: Column, score: Column) -> Column:
    """``score`` when the label is exactly POSITIVE, otherwise ``-score``."""
    return F.when(label == F.lit("POSITIVE"), score).otherwise(-score)


def probability_flag(p: Column, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above ``threshold``, else 0."""
    return F.when(p > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def not_nan(c: Column) -> Column:
    """The value, with NaN turned into null so aggregates and tests skip it."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
