"""Periodic runs against a search of all stretches."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskscreen.llm.periodic_runs import find_runs, periodic_runs, run_digest


def all_runs(words, least=6, repeats=4):
    """Runs by their definition: every stretch with every period."""
    runs, n = set(), len(words)
    for q in range(1, n // repeats + 1):
        start = 0
        while start < n:
            end = min(start + q, n)
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, repeats * q) and not any(
                all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, q)
            ):
                runs.add((start, end - start, q))
            start = end - q + 1 if end < n else n
    return sorted(runs, key=lambda r: (r[0], r[2]))


def found(words, **limits):
    return list(zip(*(x.tolist() for x in find_runs(np.array(words, np.int64), **limits))))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(0, 9))
def test_runs_equal_those_of_all_stretches(around, unit, times):
    words = around[:10] + unit * times + around[10:]
    assert found(words) == all_runs(words)
    assert found(words, least=2, repeats=2) == all_runs(words, 2, 2)


def test_one_word_repeated_is_one_run():
    assert found([7] * 3000) == [(0, 3000, 1)]


def collapse(text):
    words = (text or "").encode().split()
    gone = {i for s, n, q in all_runs(words) for i in range(s + q, s + n)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_texts_lose_what_their_runs_repeat(spark, docs):
    # Made up for the test: loops within and at both ends of a text, with odd white space, beside the usual odd texts.
    extra = ["a b  c\ta b c a b c a b c a", "x " + "Go now. " * 9 + "end", "go GO " * 4, "é " * 6, "é " * 5, " a a a a a a\n", "a b " * 7]
    made = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id bigint, text string")
    both = docs.select("doc_id", "text").union(made)
    texts = {r.doc_id: r.text for r in both.collect()}
    rows = periodic_runs(both).collect()
    assert len(rows) == both.count()
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        if len(words) < 200:
            assert [tuple(x) for x in r.runs] == all_runs(words)
            assert r.collapsed == collapse(texts[r.doc_id])
        assert r.n_words == len(words)


def test_most_repeats_win_then_the_first(spark):
    text = "a a a a a a x " + "b b b b b b y " + "c d " * 4
    r = run_digest(periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string"))).orderBy("doc_id").collect()
    assert r[0][:6] == (1, 3, 0, 6, 1, 6000)
    assert r[1][:6] == (2, 0, None, None, None, None)
    assert r[1].runs_sha256 == r[1].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_documents(no_docs):
    assert periodic_runs(no_docs).count() == 0
