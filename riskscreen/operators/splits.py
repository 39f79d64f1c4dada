"""Seeded stratified splits and folds with exact per-class quotas.

Rows are ranked within their label by a salted md5 of the record key. The rank
runs over hash-prefix buckets (see `ordered`), so the two labels never become two
giant window partitions. Quotas are computed on the driver from the per-label
counts (one number per label) with exact integer arithmetic, then applied as
literals in one projection.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators.ordered import hash_prefix_rank

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def _largest_remainder(total: int, weights: dict[int, int]) -> dict[int, int]:
    """Split `total` in proportion to weights: floors first, leftovers to the largest
    fractional parts, ties going to the smaller label."""
    denom = sum(weights.values())
    if denom == 0:
        return {k: 0 for k in weights}
    base = {k: (total * w) // denom for k, w in weights.items()}
    remainders = sorted(weights, key=lambda k: (-((total * weights[k]) % denom), k))
    for k in remainders[: total - sum(base.values())]:
        base[k] += 1
    return base


def split_quotas(class_counts: dict[int, int], spec: schema.SplitSpec = schema.SplitSpec()) -> dict[int, tuple]:
    """Per label: (train, validation, test) row counts.

    The holdout is ceil(holdout * n) rows and the test set ceil(test_of_holdout *
    holdout); train quotas go to labels by largest remainder, and validation
    quotas likewise within each label's holdout rows.
    """
    n = sum(class_counts.values())
    holdout = math.ceil(Fraction(str(spec.holdout)) * n)
    test = math.ceil(Fraction(str(spec.test_of_holdout)) * holdout)
    validation = holdout - test
    train = _largest_remainder(n - holdout, class_counts)
    held = {k: class_counts[k] - train[k] for k in class_counts}
    val = _largest_remainder(validation, held)
    return {k: (train[k], val[k], held[k] - val[k]) for k in class_counts}


def seeded_hash(key_col: str, seed: int) -> F.Column:
    """Lowercase hex md5 of '<seed>:<key>' (a null key hashes as empty text)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit(""))))


def ranked_within_label(
    df: DataFrame, label_col: str, key_col: str, seed: int, prefix_len: int = 3
) -> DataFrame:
    """Adds `rank`: 1-based position within the label by (md5(seed:key), key).

    Rows tied on both are interchangeable; a hash of the whole row orders them
    so that a recomputed task reproduces the same ranks.
    """
    hashed = df.withColumn("_h", seeded_hash(key_col, seed)).withColumn(
        "_row", F.xxhash64(*[F.col(c) for c in df.columns])
    )
    return hash_prefix_rank(hashed, [label_col], "_h", [key_col, "_row"], prefix_len).drop("_h", "_row")


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    return {r[label_col]: r["count"] for r in df.groupBy(label_col).count().collect()}


def stratified_split(
    df: DataFrame,
    label_col: str = schema.LABEL,
    key_col: str = schema.IDENTIFIER,
    spec: schema.SplitSpec = schema.SplitSpec(),
) -> DataFrame:
    """Adds `split` (train, validation, test) and `rank` within the label."""
    quotas = split_quotas(class_counts(df, label_col), spec)
    ranked = ranked_within_label(df, label_col, key_col, spec.seed)
    y, r = F.col(label_col), F.col("rank")
    train_q = F.lit(0)
    val_q = F.lit(0)
    for label, (tr, va, _) in sorted(quotas.items()):
        train_q = F.when(y == label, F.lit(tr)).otherwise(train_q)
        val_q = F.when(y == label, F.lit(tr + va)).otherwise(val_q)
    split = F.when(r <= train_q, F.lit(TRAIN)).when(r <= val_q, F.lit(VALIDATION)).otherwise(F.lit(TEST))
    return ranked.withColumn("split", split)


def assign_folds(split_df: DataFrame, k: int = 3) -> DataFrame:
    """Train rows with fold = (rank - 1) mod k; train rows hold each label's first ranks."""
    return split_df.where(F.col("split") == TRAIN).withColumn("fold", ((F.col("rank") - 1) % k).cast("int"))


def split_profile(split_df: DataFrame, label_col: str = schema.LABEL) -> DataFrame:
    """Rows, positives and positive rate per split and for train plus validation."""
    y = F.col(label_col)
    tag = F.explode(
        F.when(F.col("split").isin(TRAIN, VALIDATION), F.array(F.col("split"), F.lit("train+validation"))).otherwise(
            F.array(F.col("split"))
        )
    )
    tagged = split_df.select(tag.alias("split"), y)
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == 1).alias("n_positive"),
        (F.count_if(y == 1) / F.count(F.lit(1))).alias("positive_rate"),
    )
