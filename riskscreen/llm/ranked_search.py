"""The best documents for each of a set of texts, ranked by weighted terms (a whole-number form of BM25).

The documents of a task form a grid: a row per term, a column per document, and in each cell
the impact of the term in the document. The grid is kept as a compressed quadtree whose nodes
hold the highest impact below them. To search, the rows of a text's terms go down the tree
together over ranges of documents: the sum of their weighted maxima bounds every score in a
range, the range with the highest bound is halved next, and ranges that can't reach the
current k-th result are dropped. So most documents are never scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen.llm.scratch import Scratch
from riskscreen.sources.tables import read_table

ITEMS = 2000  # texts searched for in one pass over the documents
TOGETHER = 512  # document ranges halved in one step
NO_ID = 2**63 - 1  # stands for a null doc_id while ranking, so that it comes last

# Letters, digits and all bytes beyond ASCII belong to terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def _counted(vocabulary):
    """Per document its number of terms, and the numbers and counts of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = terms(text.as_py() or "")
                numbers = np.fromiter((i for i in map(known.get, words) if i is not None), np.int32)
                each, n = np.unique(numbers, return_counts=True)
                sizes.append(len(words))
                found.append(each)
                counts.append(n.astype(np.int32))
                ends.append(ends[-1] + len(each))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (found, counts) if x]
            if sizes:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return run


class Treap(NamedTuple):
    """Cells that hold a value or have one below them, from the root down; the last one stands for all others."""

    quarters: np.ndarray  # the four cells below each one, in a row
    peak: np.ndarray  # highest value below; sums of whole numbers below 2^53 are exact
    height: int


def spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2^31, each followed by a zero."""
    x = x.astype(np.int64)
    for shift, bits in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & bits
    return x


def build_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Treap:
    """The tree over a square grid of side 2^height with one value per given cell."""
    code = spread(rows) << 1 | spread(columns)
    order = np.argsort(code)
    codes, peaks = [code[order]], [values[order].astype(np.float64)]
    for _ in range(height):
        new = np.flatnonzero(np.diff(codes[-1] >> 2, prepend=-1))
        codes.append(codes[-1][new] >> 2)
        peaks.append(np.maximum.reduceat(peaks[-1], new))
    codes.reverse()
    start = np.cumsum([0, *map(len, codes)])
    quarters = np.full(4 * (start[-1] + 1), start[-1])
    for above, level, first, up in zip(codes, codes[1:], start[1:], start):
        quarters[4 * (up + np.searchsorted(above, level >> 2)) + (level & 3)] = first + np.arange(len(level))
    return Treap(quarters, np.concatenate([*reversed(peaks), [0.0]]), height)


def search(tree: Treap, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The k best of the given results and the tree's documents, as (-score, id) in order.

    weights are floats. ids are those of the columns, in ascending order. Of a range whose bound equals the k-th
    score only smaller ids could still enter.
    """
    cells, start, level = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    bound = tree.peak[cells] @ weights
    while len(bound):
        score, last = (-best[-1][0], best[-1][1]) if len(best) == k else (0, -1)
        open_ = np.flatnonzero((bound > score) | (bound == score) & (ids[start] < last))
        if len(open_) > TOGETHER:
            order = np.argpartition(-bound[open_], TOGETHER)
            now, later = open_[order[:TOGETHER]], open_[order[TOGETHER:]]
        else:
            now, later = open_, open_[:0]
        down = tree.height - 1 - level[now]
        quarter = 4 * cells[now] + 2 * (rows >> down[:, None] & 1)
        new = [(cells[later], start[later], level[later], bound[later])]
        for right in (0, 1):
            inner = tree.quarters[quarter + right]
            new.append((inner, start[now] + (right << down), level[now] + 1, tree.peak[inner] @ weights))
        cells, start, level, bound = map(np.concatenate, zip(*new))
        leaf = level == tree.height
        scored = np.flatnonzero(leaf & (bound > 0))
        if len(scored):
            best = sorted([*best, *zip((-bound[scored].astype(np.int64)).tolist(), ids[start[scored]].tolist())])[:k]
        inner = ~leaf & (start < len(ids))
        cells, start, level, bound = cells[inner], start[inner], level[inner], bound[inner]
    return best


def _ranked(queries, documents: int, total: int, k: int):
    """Per task, the k best documents of every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = queries.value
        best: list[list[tuple[int, int]]] = [[] for _ in searched]
        for batch in batches:
            order = np.argsort(batch.column("doc_id").to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            found, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            columns = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
            rows = found.flatten().to_numpy()
            if not len(rows):
                continue
            m = 100 - 90 + 90 * n * documents // total
            impact = 1_000_000_000 * counts // (1000 * counts + 8 * m[columns])
            height = int(max(rows.max(), len(ids) - 1, 1)).bit_length()
            tree = build_treap(rows, columns, impact, height)
            for i, (mine, weights) in enumerate(searched):
                here = mine < 1 << height
                best[i] = search(tree, mine[here], weights[here], ids, best[i], k)
        results = [(i, doc, -score) for i, rows in enumerate(best) for score, doc in rows]
        if results:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*results)], ["item", "doc_id", "score"])

    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, scratch: Scratch | None = None) -> DataFrame:
    """The k highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are maximal stretches of ASCII letters, digits and all characters beyond ASCII. A
    term weighs more the fewer documents have it, and counts for less in long documents.
    Equal scores rank by ascending doc_id, with null last; scores of 0 are left out, so an item
    without known terms has no rows. Each row of documents and of items counts by itself,
    null texts have no terms, and other columns are ignored. Items are taken ITEMS at a time,
    each time against all documents.
    """
    spark, scratch = docs.sparkSession, scratch or Scratch(docs.sparkSession, "ranked_search")
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    stream, results = items.select("item_id", "text").toLocalIterator(), []
    while chunk := list(islice(stream, ITEMS)):
        wanted = [set(terms(r.text or "")) for r in chunk]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
        known = spark.sparkContext.broadcast(vocabulary)
        postings = scratch.store(docs.mapInArrow(_counted(known), "doc_id bigint, n bigint, terms array<int>, counts array<int>"))
        size = postings.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("total")).first()
        having = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weigh = lambda i: math.floor(1000 * math.log((2 * size.documents + 2) / (2 * having[i] + 1)))
        rows = [np.array(sorted(vocabulary[t] for t in w if vocabulary[t] in having), np.int64) for w in wanted]
        queries = spark.sparkContext.broadcast([(r, np.array([weigh(i) for i in r.tolist()], np.float64)) for r in rows])
        found = postings.mapInArrow(_ranked(queries, size.documents, size.total or 1, k), "item bigint, doc_id bigint, score bigint")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(chunk)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = scratch.store(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), keep=True)
        results.append(top.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by their terms."""
    with Scratch(spark, "ranked_search") as scratch:
        return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), scratch=scratch)
