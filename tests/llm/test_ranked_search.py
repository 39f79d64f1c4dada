"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscreen.llm import ranked_search
from riskscreen.llm.ranked_search import best_documents, build_treap, search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def all_scores(docs, items, k=10):
    """The ranking by its definition."""
    counted = [(d, Counter(terms(t))) for d, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    having = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for (doc, c), size in zip(counted, sizes):
            m = 10 + 90 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def test_terms_match_the_pattern():
    text = "".join(map(chr, range(0x250))) + "Ab1_c-D É x"
    assert [t.decode() for t in ranked_search.terms(text)] == terms(text)


@pytest.mark.parametrize("items_at_once", [2000, 7])
def test_ranking_equals_that_of_all_scores(spark, docs, items_at_once, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", items_at_once)
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    items = [(i, (t or "")[:150]) for i, (_, t) in enumerate(texts[:25])] + [(100, None), (101, "nothing-known"), (102, "the the THE")]
    made = spark.createDataFrame(items, "item_id bigint, text string").withColumn("score", F.lit(1))
    got = sorted(tuple(r) for r in best_documents(docs, made).select("item_id", "rank", "doc_id", "score").collect())
    assert got == all_scores(texts, items)


def test_best_first_search_of_a_random_grid():
    rng = np.random.default_rng(3)
    grid = rng.integers(0, 50, (40, 300)) * (rng.random((40, 300)) < 0.2)
    grid[:, 100:200] = grid[:, 100:101]  # many equal documents
    rows, columns = np.nonzero(grid)
    tree = build_treap(rows, columns, grid[rows, columns], 9)
    ids = np.arange(300) * 3
    for _ in range(30):
        mine = np.sort(rng.choice(40, 6, replace=False))
        weights = rng.integers(1, 9, 6)
        want = sorted(zip((-(weights @ grid[mine])).tolist(), ids.tolist()))[:10]
        assert search(tree, mine, weights.astype(float), ids, [], 10) == [w for w in want if w[0] < 0]


def test_no_documents_or_items(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "the house")], "item_id bigint, text string")
    assert best_documents(no_docs, items).count() == 0
    assert best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_document_without_id_ranks_last_among_equals(spark):
    made = spark.createDataFrame([(None, "red fox"), (5, "red fox"), (6, "blue"), (7, "green")], "doc_id bigint, text string")
    got = best_documents(made, spark.createDataFrame([(1, "fox")], "item_id bigint, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [5, None]
