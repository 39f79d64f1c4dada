"""Near-duplicate vectors by p-stable locality-sensitive hashing with exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.buckets import block_pairs, bucket_runs, join_counted
from riskscreen.llm.graph import components
from riskscreen.llm.scratch import Scratch
from riskscreen.llm.texts import mix, numbered
from riskscreen.llm.vectors import is_usable, matrices
from riskscreen.sources.tables import read_table

WIDTH = 4.0  # width of the cells that projections are rounded to
FAR = math.sqrt(2)  # distance of two unrelated unit vectors
BUCKET_ROWS = 1000  # unrelated vectors that a bucket should hold on average
BUCKET_BLOCK = 2048  # rows of a bucket compared at once


def same_cell_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that a random projection puts two points of this distance into one cell."""
    t = width / distance
    tail = 0.5 * math.erfc(t / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_plan(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    Unrelated vectors share a bucket with a chance of about BUCKET_ROWS / rows, so
    buckets keep their size as the input grows; a pair at min_cosine meets in at
    least one table with a chance of `recall`.
    """
    near, far = same_cell_chance(math.sqrt(2 - 2 * min_cosine)), same_cell_chance(FAR)
    hashes = max(1, math.ceil(math.log(max(rows, 1) / BUCKET_ROWS) / -math.log(far)) if rows > BUCKET_ROWS else 1)
    return hashes, math.ceil(math.log(1 - recall) / math.log(1 - near**hashes))


def _bucket_keys(hashes: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        factors = numbered(hashes, seed=4000)
        for batch in batches:
            node, vector = batch.columns
            for rows, x in matrices(vector):
                size = x.shape[1]
                if size not in drawn:
                    rng = np.random.default_rng([seed, size])
                    drawn[size] = rng.standard_normal((size, tables * hashes)), rng.uniform(0, WIDTH, tables * hashes)
                direction, shift = drawn[size]
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                cells = np.floor((x @ direction + shift) / WIDTH).astype(np.int64).view(np.uint64)
                keys = (cells.reshape(len(x), tables, hashes) * factors).sum(2, dtype=np.uint64)
                keys = mix(keys + numbered(tables, seed=6000 + size)).view(np.int64)
                at = pa.array(np.arange(len(x) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays(
                    [node.take(pa.array(rows)), pa.ListArray.from_arrays(at, pa.array(keys.ravel()))], ["node", "keys"]
                )

    return run


def _linked(min_cosine: float):
    """Per run of a bucket and member: copies linked here first, and one member of its linked group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bucket_runs(batches):
            rows = rows.combine_chunks()
            parts = list(matrices(rows["vector"].chunk(0)))
            side, node, copies, table = (rows[c].to_numpy() for c in ("side", "node", "copies", "table"))
            keys = np.asarray(rows["keys"].chunk(0).flatten()).reshape(len(node), -1)
            (_, x), *_ = parts
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            if len(right):
                i, j = np.nonzero(x[left] @ x[right].T >= min_cosine)
                i, j = left[i], right[j]
            else:
                i, j = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
            new = np.ones(len(i), bool)
            for t in range(table[0]):  # a pair counts in the first table where it meets
                new &= keys[i, t] != keys[j, t]
            i, j = i[new], j[new]
            if not len(i):
                continue
            links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            group = np.arange(len(node))
            while True:
                low = np.minimum(group[i], group[j])
                if (low == group[i]).all() and (low == group[j]).all():
                    break
                np.minimum.at(group, i, low)
                np.minimum.at(group, j, low)
            has = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[has]), pa.array(links[has].astype(np.int64)), pa.array(node[group[has]])], ["node", "links", "peer"]
            )

    return run


def similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    seed: int = 17,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Links vectors whose cosine, in double precision, is at least min_cosine.

    Returns, for every row, vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable over links) and kept (it is its own
    component's id).

    Normalised vectors are projected on random Gaussian directions, and the rounded
    projections bucket them in several tables (table_plan). Cosines are computed
    within buckets, block by block, so a bucket that holds much of the input spreads
    over many tasks, and only counts and one peer per member leave a block. Equal
    vectors are one member with a count. No pair below min_cosine is linked; a pair
    right at it is found with a chance of `recall`, closer ones more surely.

    Vectors that are null, empty, zero, or hold null or non-finite components link
    with nothing, and neither do vectors of different lengths. Rows that repeat a
    vec_id are rows of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = is_usable("vector") & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("vector")))
    with Scratch(spark, "similar_vectors") as scratch:
        classes = rows.where("node is not null").groupBy("node").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
        )
        classes = scratch.store(classes)
        hashes, tables = table_plan(classes.count(), min_cosine, recall)
        keys = classes.select("node", "vector").mapInArrow(
            _bucket_keys(hashes, tables, seed), "node bigint, keys array<bigint>"
        )
        members = scratch.store(classes.join(keys, "node"))
        placed = members.select("node", F.posexplode("keys").alias("table", "bucket"))
        shared = scratch.store(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
        placed = scratch.store(join_counted(placed, shared, "bucket").drop("n"))
        payload = members.select("node", "copies", "vector", "keys")
        found = block_pairs(placed, "bucket", "node", BUCKET_BLOCK, payload=payload).mapInArrow(
            _linked(min_cosine), "node bigint, links bigint, peer bigint"
        )
        found = scratch.store(found)
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        groups = components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")), scratch)
        grouped = (
            classes.select("node", "first_id", "copies")
            .join(counts, "node", "left")
            .join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
        grouped = grouped.join(first, "component").select(
            "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        )
        result = rows.select("vec_id", "node").join(grouped, "node", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return scratch.store(
            result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))), keep=True
        )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
