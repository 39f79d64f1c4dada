"""Every stage of the corpus pipeline on odd rows and on none."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import COLUMNS, STAGES, keep_one_of_near_duplicates
from tests.llm.conftest import DOCS, texts


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_stages_pass_on_what_they_keep(spark, docs, no_docs, tmp_path):
    kept = {}
    rows = docs
    for name, stage in STAGES:
        assert stage(spark, no_docs, "").count() == 0
        stage(spark, rows, "").write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id for r in rows.select("doc_id").collect()}
        assert name == "tokens" or rows.columns == list(COLUMNS)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert kept["language"] == {i for i, t in texts.items() if t and any(c.isalpha() for c in t)}
    assert not {*range(30, 38)} & kept["near_duplicates"]
    assert kept["tokens"] == kept["source_mix"] <= kept["near_duplicates"] < kept["repeated_lines"] < kept["language"]


def test_rows_that_share_a_doc_id_are_judged_by_their_own_text(spark):
    first, second, third = texts()[:3]
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (None, third), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, "a", "b", "c") for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (2, second), (3, third), (None, third), (4, None)], key=str)
