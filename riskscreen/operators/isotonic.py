"""Exact isotonic regression of 0/1 labels on scores, split over score ranges.

The best non-decreasing fit pools neighbouring scores whose observed rates fall instead of
rise, until none does, and the order of pooling doesn't matter. So each range of scores is
pooled by itself first, in parallel, and only the pooled blocks of a group meet in one
task. Rates of such blocks rise strictly, and n rows can form at most about n^(2/3) groups
of strictly rising rates, so that task stays small where the group does not.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.operators.ordered import BUCKET, quantile_buckets
from riskscreen.session import materialize

POINTS_PER_RANGE = 100_000


def pooled(pos: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The number of the pooled block of each of the given points, which lie in ascending order.

    Rates are compared as products of whole numbers, so there is no rounding.
    """
    stack: list[list[int]] = []  # positives, rows and first point of each block
    for i, (p, m) in enumerate(zip(pos.tolist(), n.tolist())):
        start = i
        while stack and stack[-1][0] * m >= p * stack[-1][1]:
            q, k, start = stack.pop()
            p, m = p + q, m + k
        stack.append([p, m, start])
    first = np.zeros(len(pos), np.int64)
    first[[b[2] for b in stack]] = 1
    return np.cumsum(first) - 1


def isotonic_fit(points: DataFrame, group_cols: Sequence[str], score: str, pos: str, n: str, out: str) -> DataFrame:
    """points with `out`, the fitted rate at each score; scores are distinct within a group.

    The fit minimises the squared error over all rows that the points count.
    """
    keys = list(group_cols)
    points = materialize(points)
    most = points.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    ranged = quantile_buckets(points, keys, score, max(4, -(-most // POINTS_PER_RANGE)))
    ranged = ranged.withColumn(BUCKET, -F.col(BUCKET))  # ascending with the score

    def pool_range(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(score)
        return part.assign(_block=pooled(part[pos].to_numpy(), part[n].to_numpy()))

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values([BUCKET, "_block"])
        number = pooled(blocks["_pos"].to_numpy(), blocks["_n"].to_numpy())
        sums = blocks.groupby(number)[["_pos", "_n"]].transform("sum")
        return blocks.assign(**{out: sums["_pos"] / sums["_n"]}).drop(columns=["_pos", "_n"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema)
    in_range = materialize(ranged.groupBy(*keys, BUCKET).applyInPandas(pool_range, f"{kinds}, _block long"))
    place = [*keys, BUCKET, "_block"]
    blocks = in_range.groupBy(*place).agg(F.sum(pos).alias("_pos"), F.sum(n).alias("_n"))
    kinds = ", ".join(f"`{c}` {blocks.schema[c].dataType.simpleString()}" for c in place)
    rates = blocks.groupBy(*keys).applyInPandas(pool_group, f"{kinds}, `{out}` double")
    return in_range.join(rates, place).select(*points.columns, out)
