"""Joining and comparing rows by keys of which a few may hold much of the input."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000  # keys that join by broadcast


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str = "n") -> DataFrame:
    """rows joined with a table of one narrow row per key that knows how many rows the key has.

    The FREQUENT most frequent keys join by broadcast and all others by shuffle, so the
    rows of a key that fills much of the input stay where they are. rows is read twice.
    """
    frequent = F.broadcast(counted.orderBy(F.desc(count), key).limit(FREQUENT))
    rest = rows.join(frequent.select(key), key, "left_anti").join(counted, key)
    return rows.join(frequent, key).unionByName(rest)


def block_pairs(
    rows: DataFrame, bucket: str, member: str, block: int, weight: str = "1", payload: DataFrame | None = None
) -> DataFrame:
    """Rows dealt so that any two of one bucket meet in exactly one run of (bucket, block, other).

    A bucket is split by hash into blocks of about `block` rows, or of that total weight
    (an SQL expression over rows). payload adds wide columns by member. A run with block =
    other holds one block (side 0); any other run holds two (sides 0 and 1). So no
    run grows with its bucket. The rows of a run lie together in one partition; read
    them with bucket_runs.
    """
    counts = rows.groupBy(bucket).agg(F.ceil(F.sum(F.expr(weight)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(member, F.lit(11)), F.col("blocks")).cast("int")
    dealt = join_counted(rows, counts, bucket, "blocks").withColumn("own", own)
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        F.col(bucket).alias("bucket"),
        F.least("own", "with").alias("block"),
        F.greatest("own", "with").alias("other"),
        (F.col("own") > F.col("with")).cast("int").alias("side"),
        *[c for c in rows.columns if c != bucket],
    )
    if payload is not None:
        dealt = dealt.join(payload, member)
        key = ["bucket", "block", "other", "side"]
        dealt = dealt.select(*key, *[c for c in dealt.columns if c not in key])
    return dealt.repartition("bucket", "block", "other").sortWithinPartitions("bucket", "block", "other")


def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of equal (bucket, block, other) of a sorted partition, each whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = [batch.column(k).to_numpy() for k in range(3)]
        change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        cuts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and any(held[-1].column(k)[0] != batch.column(k)[a] for k in range(3)):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
