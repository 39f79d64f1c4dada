"""Running totals in descending order within groups, without a per-group task.

A window partitioned only by a group key puts the whole group into one task; a
model that scored a third of all rows would then be sorted and summed on one
core. Here each group's values are cut into buckets at approximate quantiles.
Bucket totals (a few rows per group) give each bucket's offset, and the window
runs within (group, bucket) partitions. Equal values always share a bucket, so
ties move together. The same scheme runs over hash-prefix buckets for ranks of
uniformly hashed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.session import materialize

BUCKET = "_bucket"


def count_at_most(x: Column, cuts: Column, lo: int, hi: int, strict: bool = False) -> Column:
    """Number of sorted cuts <= x (< x when strict), by binary search over positions [lo, hi).

    The nested CASE has depth log2(hi - lo), so each row does a handful of
    comparisons inside generated code.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    cut = F.get(cuts, mid)
    below = (cut < x) if strict else (cut <= x)
    return F.when(below, count_at_most(x, cuts, mid + 1, hi, strict)).otherwise(count_at_most(x, cuts, lo, mid, strict))


def block_cuts(cuts: Column, n_cuts: int, block: int) -> tuple[Column, Column]:
    """Split a sorted cut array into blocks and their first elements, once per group."""
    n_blocks = -(-n_cuts // block)
    blocks = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda i: F.slice(cuts, i * block + 1, block))
    heads = F.transform(blocks, lambda b: F.get(b, 0))
    return heads, blocks


def with_cut_rank(
    df: DataFrame, x: str, heads: str, blocks: str, n_cuts: int, block: int, out: str, strict: bool = False
) -> DataFrame:
    """Add `out` = count_at_most over many cuts: search the block heads, then one block.

    The block index is its own column, so each search stays a short CASE tree and
    generated code stays small for arrays of any length.
    """
    n_blocks = -(-n_cuts // block)
    j = f"_j_{out}"
    with_j = df.withColumn(j, count_at_most(F.col(x), F.col(heads), 0, n_blocks, strict))
    with_block = with_j.withColumn(f"_b_{out}", F.get(F.col(blocks), F.col(j) - 1))
    inner = count_at_most(F.col(x), F.col(f"_b_{out}"), 0, block, strict)
    rank = F.when(F.col(j) == 0, F.lit(0)).otherwise((F.col(j) - 1) * block + inner)
    return with_block.withColumn(out, rank).drop(j, f"_b_{out}")


def quantile_buckets(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_buckets: int, accuracy: int = 10_000
) -> DataFrame:
    """Add BUCKET: 0 holds a group's highest values, n_buckets - 1 its lowest.

    Cuts come from percentile_approx, a mergeable sketch with bounded state per
    group, so the cut table has one row of n_buckets - 1 values per group.
    """
    if n_buckets <= 1:
        return df.withColumn(BUCKET, F.lit(0))
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.groupBy(*group_cols).agg(F.percentile_approx(value_col, fractions, accuracy).alias("_cuts"))
    with_cuts = df.join(cuts, list(group_cols))
    rank_up = count_at_most(F.col(value_col), F.col("_cuts"), 0, n_buckets - 1)
    return with_cuts.withColumn(BUCKET, F.lit(n_buckets - 1) - rank_up).drop("_cuts")


def running_totals(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    out_cols: Sequence[str],
) -> DataFrame:
    """Inclusive running sums of value_cols in the given order within each group.

    `bucketed` carries BUCKET, which must be non-decreasing along the order within
    a group; the window then only ever spans one (group, bucket) partition.
    """
    keys = list(group_cols)
    totals = bucketed.groupBy(*keys, BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, BUCKET, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    joined = bucketed.join(offsets, keys + [BUCKET])
    upto = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        *bucketed.columns,
        *[(F.col(f"_o_{v}") + F.sum(v).over(upto)).alias(o) for v, o in zip(value_cols, out_cols)],
    )


def descending_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    out_cols: Sequence[str],
    n_buckets: int,
    next_cols: Sequence[str] = (),
) -> DataFrame:
    """Running sums by descending value_col within groups; value_col is distinct per group."""
    bucketed = quantile_buckets(df, group_cols, value_col, n_buckets)
    result = running_totals(bucketed, group_cols, [F.col(value_col).desc()], sum_cols, out_cols)
    if next_cols:
        return _with_next(result, group_cols, value_col, next_cols)
    return result.drop(BUCKET)


def _with_next(bucketed: DataFrame, group_cols: Sequence[str], value_col: str, next_cols: Sequence[str]) -> DataFrame:
    """Values of the next row in descending value order, across bucket boundaries."""
    keys = list(group_cols)
    within = Window.partitionBy(*keys, BUCKET).orderBy(F.col(value_col).desc())
    lead = bucketed.select("*", *[F.lead(c).over(within).alias(f"_lead_{c}") for c in next_cols])
    firsts = bucketed.groupBy(*keys, BUCKET).agg(
        F.max(F.struct(F.col(value_col).alias("_v"), *[F.col(c) for c in next_cols])).alias("_first")
    )
    following = Window.partitionBy(*keys).orderBy(BUCKET)
    nexts = firsts.select(*keys, BUCKET, F.lead("_first").over(following).alias("_next_first"))
    joined = lead.join(nexts, keys + [BUCKET])
    return joined.select(
        *[c for c in bucketed.columns if c != BUCKET],
        *[F.coalesce(F.col(f"_lead_{c}"), F.col("_next_first")[c]).alias(f"next_{c}") for c in next_cols],
    )


def hash_prefix_rank(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, tie_cols: Sequence[str], prefix_len: int = 3
) -> DataFrame:
    """1-based rank within groups by (hash_col, *tie_cols) ascending, as column `rank`.

    hash_col is a lowercase hex digest, so its leading digits spread rows evenly
    over 16**prefix_len buckets; bucket counts give offsets and row_number runs
    within buckets.
    """
    keys = list(group_cols)
    b = df.withColumn(BUCKET, F.substring(F.col(hash_col), 1, prefix_len))
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = b.join(offsets, keys + [BUCKET])
    within = Window.partitionBy(*keys, BUCKET).orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    return joined.withColumn("rank", F.col("_off") + F.row_number().over(within)).drop(BUCKET, "_off")


def sorted_rank(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """1-based rank of distinct values of any type within groups, ascending with null last, as column `rank`.

    The rows are dealt out in ranges of group and value, so no task has to hold a group.
    """
    order = F.col(value_col).asc_nulls_last()
    ranged = df.repartitionByRange(*group_cols, order).withColumns({BUCKET: F.spark_partition_id(), "_one": F.lit(1)})
    return running_totals(materialize(ranged), group_cols, [order], ["_one"], ["rank"]).drop(BUCKET, "_one")


def bucketed_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    lead_col: str,
    order_cols: Sequence[Column],
    n_buckets: int = 16,
    out: str = "rank",
) -> DataFrame:
    """1-based rank within groups, ordered by lead_col descending (nulls last), then order_cols.

    Rows are cut into buckets by approximate quantiles of lead_col (null values
    get a last bucket of their own); bucket sizes give each bucket's offset and
    the row numbers run within (group, bucket) partitions only. order_cols must
    make the order total, so the rank has no gaps and no ties.
    """
    keys = list(group_cols)
    non_null = df.where(F.col(lead_col).isNotNull())
    bucketed = quantile_buckets(non_null, keys, lead_col, n_buckets).unionByName(
        df.where(F.col(lead_col).isNull()).withColumn(BUCKET, F.lit(n_buckets))
    )
    ranked = running_totals(
        bucketed.withColumn("_one", F.lit(1)),
        keys,
        [F.col(lead_col).desc_nulls_last(), *order_cols],
        ["_one"],
        [out],
    )
    return ranked.withColumn(out, F.col(out).cast("int")).drop("_one", BUCKET)
