"""Near-duplicate documents by one-permutation MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.buckets import block_pairs, bucket_runs, join_counted
from riskscreen.llm.graph import components
from riskscreen.llm.scratch import Scratch, if_small
from riskscreen.llm.texts import blocks, find_words, mix, numbered, shingles
from riskscreen.sources.tables import read_table

ROWS = 4  # signature bins per band
SKETCH_MISS = 1e-5  # chance that the sketches refuse a pair right at the threshold
BUCKET_BLOCK = 1024  # members of one bucket compared at once
LONG_SET = 4096  # shingles that weigh as much as one more member, so that a block's sets fit in memory


def signatures(values: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: per document the smallest shingle hash in each of `bins` ranges.

    Shingles are sorted within a document and ranges ascend with the hash, so the
    first hash of a range is its minimum. An empty range copies the one that a
    fixed random walk over the ranges meets first (optimal densification).
    Documents without shingles get zeros.
    """
    rows = len(offsets) - 1
    owners = np.repeat(np.arange(rows), np.diff(offsets))
    cells = owners * bins + (((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    found = np.zeros(rows * bins, np.uint64)
    full = np.zeros(rows * bins, bool)
    found[cells[first]], full[cells[first]] = values[first], True
    found, full = found.reshape(rows, bins), full.reshape(rows, bins)
    out = found.copy()
    row, cell = np.nonzero(~full & full.any(1)[:, None])
    step = 0
    while len(row):
        source = (numbered(bins, seed=5000 + step * bins) >> np.uint64(8)) % np.uint64(bins)
        source = source.astype(np.int64)[cell]
        met = full[row, source]
        out[row[met], cell[met]] = found[row[met], source[met]]
        row, cell, step = row[~met], cell[~met], step + 1
    return out


def set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per document for its whole set of shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _fingerprints(size: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = numbered(ROWS, seed=2000)
        for batch in batches:
            ids, versions, texts = batch.columns
            for first, data, offsets in blocks(texts):
                rows = len(offsets) - 1
                values, at = shingles(find_words(data, offsets), size, rows)
                counts = np.diff(at)
                signature = signatures(values, at, bands * ROWS)
                keys = (signature.reshape(rows, bands, ROWS) * factors).sum(2, dtype=np.uint64)
                keys = mix(keys + numbered(bands, seed=3000)).view(np.int64)
                own = ids.slice(first, rows)
                usable = (counts > 0) & own.is_valid().to_numpy(zero_copy_only=False)
                lengths = np.where(usable, bands, 0)
                sketch = (signature & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        own,
                        versions.slice(first, rows),
                        pa.array(counts),
                        pa.array(set_keys(values, at)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(keys[usable].ravel())
                        ),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                    ],
                    ["doc_id", "version", "n_shingles", "same", "bands", "sketch"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, texts = batch.columns
            for first, data, offsets in blocks(texts):
                values, at = shingles(find_words(data, offsets), size, len(offsets) - 1)
                own = nodes.slice(first, len(at) - 1)
                sets = pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
                meant = pa.array(own.to_numpy() == set_keys(values, at))  # not another text under the same doc_id
                yield pa.RecordBatch.from_arrays([own.filter(meant), sets.filter(meant)], ["node", "shingles"])

    return run


def similar(x: bytes | pa.Buffer, y: bytes | pa.Buffer, percent: int) -> bool:
    """Whether two sets of shingles, stored as bytes, share at least `percent` of their union."""
    both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = batch.columns
            keep = pa.array([similar(x.as_buffer(), y.as_buffer(), percent) for x, y in zip(left, right)], pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])

    return run


def least_alike(percent: int, values: int) -> float:
    """Share of equal sketch values below which a pair at the threshold falls with a chance of at most SKETCH_MISS."""
    share, below = percent / 100, 0.0
    for equal in range(values + 1):
        below += comb(values, equal) * share**equal * (1 - share) ** (values - equal)
        if below > SKETCH_MISS:
            return equal / values
    return 1.0


def _joining_links(percent: int):
    """Links that join components of one bucket block: at most one fewer than it has components.

    Sketches propose pairs of different components. The most alike are confirmed first, on
    their full sets; pairs that earlier links have joined by then are skipped.
    """

    def proposed(left: pa.Table, right: pa.Table, same_block: bool) -> tuple[np.ndarray, np.ndarray]:
        n, m = left["n_shingles"].to_numpy()[:, None], right["n_shingles"].to_numpy()[None, :]
        x = np.frombuffer(b"".join(left["sketch"].to_pylist()), np.uint8).reshape(len(left), -1)
        y = np.frombuffer(b"".join(right["sketch"].to_pylist()), np.uint8).reshape(len(right), -1)
        apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
        apart &= 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
        if same_block:
            apart = np.triu(apart, 1)
        i, j = np.nonzero(apart)
        least = least_alike(percent, x.shape[1]) - 2 / np.minimum(n[i, 0], m[0, j])
        alike = np.concatenate([(x[i[k : k + 65536]] == y[j[k : k + 65536]]).mean(1) for k in range(0, len(i), 65536)] or [least])
        near = np.flatnonzero(alike >= least)
        near = near[np.argsort(-alike[near], kind="stable")]
        return i[near], j[near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bucket_runs(batches):
            side = rows["side"].to_numpy()
            left, right = rows.filter(pa.array(side == 0)), rows.filter(pa.array(side == 1))
            same = not len(right)
            right = left if same else right
            i, j = proposed(left, right, same)
            if not len(i):
                continue
            _, group = np.unique(np.concatenate([left["component"].to_numpy(), right["component"].to_numpy()]), return_inverse=True)
            sets, others, links = left["shingles"].to_pylist(), right["shingles"].to_pylist(), []
            for k in range(0, len(i), 4096):
                a, b = i[k : k + 4096], j[k : k + 4096]
                apart = group[a] != group[len(left) + b]
                for p, q in zip(a[apart].tolist(), b[apart].tolist()):
                    one, two = group[p], group[len(left) + q]
                    if one != two and similar(sets[p], others[q], percent):
                        group[group == two] = one
                        links.append((p, q))
            p, q = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(left["node"].to_numpy()[p]), pa.array(right["node"].to_numpy()[q])], ["a", "b"]
            )

    return run


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, bands: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent` of their word shingles.

    Returns, for every row, doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links), kept (it is its own component's id) and version (xxhash64 of the
    text, which tells rows of one doc_id apart).

    1. One pass turns each text into the bins of a one-permutation MinHash. Rows
       with equal shingle sets fall into one class at once, however many they are.
    2. Classes that agree in a band of bins share a bucket. Each bucket links its
       members to one hub only (a star), so pairs grow with the members, not with
       their square.
    3. Candidate pairs are confirmed on their full shingle sets.
    4. A star misses a link between two members when neither is like the hub.
       Buckets whose members are still in several components are compared block by
       block: one-byte sketches propose pairs, and full sets confirm them. A block
       returns only links that join components, never all pairs of a group.

    With 20 bands of 4 bins, two texts at the default threshold share no bucket with
    a chance of about 3 in 100,000. If a star misses their link, their sketches refuse it
    with a chance of at most 1 in 100,000, so about 4 in 100,000 such links are missed in all.

    Texts with fewer than `size` words count as one shingle. Null, empty or blank
    texts have none: they link with nothing and are kept. A row without doc_id
    links with nothing and has no component_id; it is kept. Rows that repeat a
    doc_id each get a row. Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    with Scratch(spark, "near_duplicates") as scratch:
        prints = scratch.store(
            docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
                _fingerprints(size, bands),
                "doc_id bigint, version bigint, n_shingles bigint, same bigint, bands array<bigint>, sketch binary",
            )
        )
        linked = prints.where("n_shingles > 0 and doc_id is not null").withColumnRenamed("same", "node").drop("version")
        classes = linked.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        # a class is known by its first document; rows of one class have equal bands
        classes = scratch.store(linked.join(classes, ["node", "doc_id"]).distinct())
        members = classes.select("node", F.explode("bands").alias("bucket"))
        shared = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.count("*").alias("n"))
        shared = scratch.store(shared.where("hub < last").drop("last"))
        members = scratch.store(join_counted(members, shared, "bucket"))
        stars = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()

        wanted = scratch.store(classes.select("node", "doc_id").join(members.select("node").distinct(), "node"))
        sets = docs.join(if_small(wanted), "doc_id").select("node", "text")
        sets = scratch.store(sets.mapInArrow(_sets(size), "node bigint, shingles binary"))

        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
        stars = stars.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        links = scratch.store(stars.mapInArrow(_confirm(percent), "a bigint, b bigint"))
        found = scratch.store(components(links, scratch))
        placed = members.where("n > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = scratch.store(placed.select("bucket", "node", "component"))
        split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        rest = join_counted(placed, scratch.store(split.where("low < high").select("bucket", "n")), "bucket").drop("n")
        rest = scratch.store(rest.join(classes.select("node", "n_shingles", "sketch"), "node"))
        blocks = block_pairs(rest, "bucket", "node", BUCKET_BLOCK, f"1 + n_shingles / {LONG_SET}", sets)
        more = scratch.store(blocks.mapInArrow(_joining_links(percent), "a bigint, b bigint"))
        if not more.isEmpty():
            found = scratch.store(components(found.toDF("a", "b").union(more), scratch))

        grouped = classes.select("node", "doc_id").join(found, "node", "left")
        grouped = grouped.withColumn("component", F.coalesce("component", "node"))
        first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        grouped = grouped.join(first, "component").select(F.col("node").alias("same"), "component_id")
        linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        result = prints.select("doc_id", "version", "n_shingles", "same").join(grouped, "same", "left")
        result = result.withColumn("component_id", F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id"))).drop("same")
        return scratch.store(
            result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), keep=True
        )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, similarity of at least 0.85."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
