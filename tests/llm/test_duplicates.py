"""Near-duplicate documents and vectors against comparisons of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from riskscreen.llm import top_matches as search
from riskscreen.llm.near_duplicates import _joining_links, near_duplicates
from riskscreen.llm.similar_vectors import similar_vectors, table_plan
from riskscreen.llm.top_matches import top_matches


def reachable(ids, linked):
    """Smallest id reachable from each id over linked pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingle_set(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r.doc_id: shingle_set(r.text, 3) for r in docs.collect()}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = reachable(sets, links)
    got = near_duplicates(docs, size=3, percent=80).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()
    }


def test_members_that_are_unlike_their_hub_are_still_linked(spark):
    # made-up chain: each text shares most words with the next, few with the rest
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[8 * i : 8 * i + 200])) for i in range(20)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), size=1, percent=90)
    assert {r.component_id for r in got.collect()} == {0}


def test_an_unlucky_sketch_does_not_refuse_a_link():
    # made-up members that share 900 of 1,100 shingles, but only 50 of 80 sketch values
    sets = [np.arange(1000, dtype=np.uint64).tobytes(), np.arange(100, 1100, dtype=np.uint64).tobytes()]
    sketches = [bytes(80), bytes(50) + b"x" * 30]
    rows = {"bucket": [1, 1], "block": [0, 0], "other": [0, 0], "side": [0, 0], "node": [5, 6], "component": [5, 6]}
    rows |= {"n_shingles": [1000, 1000], "sketch": sketches, "shingles": sets}
    links = [b.to_pylist() for b in _joining_links(80)(iter([pa.RecordBatch.from_pydict(rows)]))]
    assert links == [[{"a": 5, "b": 6}]]


def test_near_duplicates_without_rows_or_ids(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, None)], "doc_id bigint, text string")
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(rows).collect()}
    assert got == {None: (None, True), 1: (1, True), 2: (2, True)}


def vectors():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 8))
    rows = [*base, *(base[:10] + 0.1 * rng.standard_normal((10, 8))), *np.repeat(base[:1], 5, 0), 3 * base[1]]
    rows = [[float(x) for x in v] for v in rows]
    return [*rows, None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]


def test_similar_vectors_equal_all_pairs(spark):
    rows = vectors()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(rows[:-7])}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.9]
    want = reachable(range(len(rows)), links)
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in similar_vectors(table, recall=0.99999).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in want}
    assert similar_vectors(table.limit(0)).count() == 0


def test_tables_keep_recall_as_rows_grow():
    small, large = table_plan(10_000, 0.9, 0.99), table_plan(10_000_000, 0.9, 0.99)
    assert small[0] < large[0] and small[1] < large[1]


def test_descent_leaves_out_nodes_that_cannot_win(monkeypatch):
    # made up for the test: tight clusters, of which a query needs only the nearest
    rng = np.random.default_rng(4)
    x = np.round(np.repeat(rng.normal(0, 900, (32, 8)), 64, 0) + rng.normal(0, 3, (2048, 8)))
    order, nodes, balls = search.ball_tree(x)
    seen, inner = [], search._inner
    monkeypatch.setattr(search, "_inner", lambda q, rows: seen.append(len(q) * len(rows)) or inner(q, rows))
    queries = x[::64]
    ids, scores = search.descend((order, x[order], nodes, balls), queries, np.full(32, -1), np.full(32, -np.inf), 5)
    full = (queries @ x.T).astype(np.int64)
    assert (scores == -np.sort(-full, 1)[:, :5]).all()
    assert (np.take_along_axis(full, ids, 1) == scores).all()
    assert sum(seen) < full.size / 4


def test_top_matches_equal_full_search(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 100)  # several shards and query groups
    monkeypatch.setattr(search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 9, (500, 6))
    x[300:400] = x[300]  # ties
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id bigint, vector array<double>")
    odd = spark.createDataFrame([(900, None), (901, [None]), (902, [1e200] * 6)], table.schema)
    got = top_matches(table.union(odd), table.where("vec_id % 20 = 0"), k=5).collect()
    assert {r.vec_id for r in got if r["rank"] == 1} <= set(range(500)) | {902}
    got = top_matches(table, table.where("vec_id % 20 = 0"), k=5).collect()
    want = set()
    for q in range(0, 500, 20):
        scores = sorted((-int(x[q] @ x[i]), i) for i in range(500) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want
    assert top_matches(table.limit(0), table.limit(0)).count() == 0
