"""Exact top-k inner-product search with ball trees over shards of the candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen.llm.scratch import Scratch
from riskscreen.llm.vectors import is_usable
from riskscreen.sources.tables import read_table

SHARD_ROWS = 16_384  # candidates under one tree
QUERY_ROWS = 4_096  # queries that visit a tree together
LEAF_ROWS = 64
EXACT = 2.0**53  # integers below this are exact in double precision
LONGEST = 2**63 - 1  # the greatest bigint


def ball_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits rows at the median along the axis from their centre's farthest row to the row farthest from it.

    Returns the row order; per node its range of that order and its two children (0 for a
    leaf); and per node its centre, followed by its radius. Node 0 is the root.
    """
    order = np.arange(len(x))
    nodes, balls, todo = [[0, len(x), 0, 0]], [], [0]
    for node in todo:  # grows as nodes are split
        a, b = nodes[node][:2]
        part = x[order[a:b]]
        centre = part.mean(0)
        away = ((part - centre) ** 2).sum(1)
        balls.append([*centre, np.sqrt(away.max())])
        if b - a > LEAF_ROWS:
            one = part[np.argmax(away)]
            axis = part[np.argmax(((part - one) ** 2).sum(1))] - one
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(part @ axis, middle)]
            nodes[node][2:] = len(nodes), len(nodes) + 1
            todo += nodes[node][2:]
            nodes += [[a, a + middle, 0, 0], [a + middle, b, 0, 0]]
    return order, np.array(nodes, np.int64), np.array(balls)


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    """The tree of one shard as a single row of packed arrays, its vectors in tree order."""
    x = np.stack(rows["vector"].to_list()).astype(np.float64)
    order, nodes, balls = ball_tree(x)
    arrays = {"ids": rows["vec_id"].to_numpy(np.int64)[order], "vectors": x[order], "nodes": nodes, "balls": balls}
    return pd.DataFrame({"dims": rows["dims"][:1], "shard": rows["shard"][:1], **{k: [v.tobytes()] for k, v in arrays.items()}})


def _inner(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products as int64; those beyond its range take its nearest end."""
    if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] < EXACT:
        return (q @ x.T).astype(np.int64)
    whole = [[int(v) for v in row] for row in x]
    exact = [[sum(a * b for a, b in zip(row, map(int, one))) for row in whole] for one in q]
    return np.array([[max(-LONGEST - 1, min(LONGEST, v)) for v in row] for row in exact], np.int64)


def descend(tree: tuple, q: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of each query's k best rows of a tree; places left over hold the id LONGEST.

    Queries go down the tree together. Each enters the child with the higher upper bound of
    its inner products first, and leaves out nodes that can't reach its kth score so far or
    the score `least` that k rows elsewhere have reached.
    """
    ids, x, nodes, balls = tree
    best_ids, best = np.full((len(q), k), LONGEST), np.full((len(q), k), -LONGEST - 1)
    norms = np.linalg.norm(q, axis=1)

    def bound(node: int, rows: np.ndarray) -> np.ndarray:
        reach = q[rows] @ balls[node, :-1] + norms[rows] * balls[node, -1]
        return np.nan_to_num(reach + 1e-9 * np.abs(reach) + 1e-6, nan=np.inf, posinf=np.inf)  # nothing is lost to rounding

    todo = [(0, np.arange(len(q)), np.full(len(q), np.inf))]
    while todo:
        node, rows, bounds = todo.pop()
        rows = rows[bounds >= np.maximum(least[rows], best[rows, -1])]
        if not len(rows):
            continue
        a, b, left, right = nodes[node]
        if left:
            lefts, rights = bound(left, rows), bound(right, rows)
            first = lefts >= rights
            todo += [(left, rows[~first], lefts[~first]), (right, rows, rights), (left, rows[first], lefts[first])]
            continue
        scores, names = _inner(q[rows], x[a:b]), np.broadcast_to(ids[a:b], (len(rows), b - a))
        other = names != own[rows, None]
        scores, names = np.where(other, scores, -LONGEST - 1), np.where(other, names, LONGEST)
        better = scores.max(1) >= best[rows, -1]
        rows = rows[better]
        scores = np.concatenate([best[rows], scores[better]], 1)
        names = np.concatenate([best_ids[rows], names[better]], 1)
        top = np.lexsort((names, ~scores))[:, :k]
        best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best_ids, best


def _search(k: int):
    def run(trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if len(trees) and len(queries):
            q = np.stack(queries["vector"].to_list()).astype(np.float64)
            shard, dims = trees.iloc[0], q.shape[1]
            tree = (
                np.frombuffer(shard["ids"], np.int64),
                np.frombuffer(shard["vectors"]).reshape(-1, dims),
                np.frombuffer(shard["nodes"], np.int64).reshape(-1, 4),
                np.frombuffer(shard["balls"]).reshape(-1, dims + 1),
            )
            own, least = queries["query_id"].to_numpy(np.int64), queries["least"].fillna(-np.inf).to_numpy(np.float64)
            ids, scores = descend(tree, q, own, least, k)
            found = ids < LONGEST
            out = pd.DataFrame({"query_id": np.repeat(own, found.sum(1)), "vec_id": ids[found], "score": scores[found]})
        return out

    return run


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k candidates with the highest inner product, ties to the smaller vec_id.

    Both tables have vec_id (unique) and vector, an array of integral doubles. A query
    doesn't match the candidate of its own vec_id. Returns query_id, rank, vec_id and
    score; queries with fewer candidates return them all.

    Candidates are dealt by hash to shards of about SHARD_ROWS. Each shard's ball tree is
    built once and stored. Queries descend it by branch and bound (`descend`). Every block
    of queries first searches one shard; its kth scores then bound the search of all
    others. Queries meet shards in blocks, so neither side is broadcast or held whole.

    Vectors that are null, empty, or hold null or non-finite components take no part;
    queries match candidates of their own length only. Scores beyond a bigint take
    its nearest end.
    """
    spark = candidates.sparkSession
    with Scratch(spark, "top_matches") as scratch:
        usable = is_usable("vector")
        rows = scratch.store(candidates.where(usable).select("vec_id", "vector", F.size("vector").alias("dims")))
        asked = queries.where(usable).select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dims"))
        asked = scratch.store(asked)
        sizes = rows.groupBy("dims").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
        groups = asked.groupBy("dims").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("groups"))
        sizes = scratch.store(sizes.join(groups, "dims"))

        def part(column: str, n: str) -> Column:
            return F.pmod(F.xxhash64(column, F.lit(5)), F.col(n)).cast("int")

        def upto(n: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

        sharded = rows.join(sizes, "dims").withColumn("shard", part("vec_id", "shards"))
        planted = "dims int, shard int, ids binary, vectors binary, nodes binary, balls binary"
        trees = scratch.store(sharded.groupBy("dims", "shard").applyInPandas(_plant, planted))
        trees = trees.join(sizes.toDF(*sizes.columns), "dims").withColumn("group", upto("groups"))
        asked = asked.join(sizes.toDF(*sizes.columns), "dims").withColumn("group", part("query_id", "groups"))
        asked = asked.withColumn("home", F.col("group") % F.col("shards"))

        keys = ["dims", "shard", "group"]

        def search(trees: DataFrame, asked: DataFrame) -> DataFrame:
            pairs = trees.groupBy(*keys).cogroup(asked.groupBy(*keys))
            return pairs.applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")

        home = asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("double"))
        first = scratch.store(search(trees.where("shard = group % shards"), home))
        known = first.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).cast("double").alias("least")
        )
        others = asked.join(known, "query_id", "left").withColumn("shard", upto("shards")).where("shard <> home")
        found = first.union(search(trees.where("shards > 1"), others))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return scratch.store(ranked.select("query_id", "rank", "vec_id", "score"), keep=True)


def top_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every embedding whose id is divisible by 50.

    Components are scaled by 256 and rounded down, so scores are exact integers.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", scaled.alias("vector"))
    rows = rows.where(is_usable("vector")).withColumn("vector", F.transform("vector", lambda x: x - F.pmod(x, F.lit(1.0))))
    return top_matches(rows, rows.where("vec_id % 50 = 0"))
