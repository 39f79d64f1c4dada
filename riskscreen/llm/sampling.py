"""Reproducible random numbers per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(column: str, seed: int) -> Column:
    """A number in (0, 1) hashed from a column with 53 random bits, so that even tiny shares are drawn exactly."""
    return (F.shiftrightunsigned(F.xxhash64(column, F.lit(seed)), 11) + 0.5) / 2.0**53


def distinct_texts(labelled: DataFrame, label: str) -> dict:
    """How many different texts each label has; a draw by a hash of the text sees copies as one."""
    different = labelled.select(label, F.xxhash64("text").alias("version")).distinct()
    return {r[label]: r["count"] for r in different.groupBy(label).count().collect()}
