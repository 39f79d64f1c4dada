"""Jobs that fit or apply models and feature chains, and those that describe scores, by the values they promise."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.functions import decisions
from riskscreen.operators import features, splits
from riskscreen.plans import  training
from tests.conftest import same_rows


@pytest.fixture(scope="module")
def split_rows(spark, small_dir):
    return training.split_patients(spark, small_dir).cache()


@pytest.fixture(scope="module")
def chain(split_rows):
    stages = features.feature_stages(training.SPEC, schema.ChainOptions.linear(True))
    return Pipeline(stages=stages).fit(split_rows.where(F.col("split") == splits.TRAIN))


@pytest.fixture(scope="module")
def coefficients(spark, small_dir):
    rows = training.logreg_interactions(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(-1, len(rows) - 1))
    return np.array([r.coefficient for r in rows])


def matrix(rows):
    return np.array([[1.0, *r[features.FEATURES]] for r in rows])


def test_refit_rows_are_train_and_validation_with_copies(spark, small_dir, split_rows):
    got = Counter(tuple(r) for r in training.union_train_val(spark, small_dir).collect())
    want = split_rows.where("split <> 'test'").select(schema.IDENTIFIER, schema.LABEL, "split").collect()
    assert got == Counter(tuple(r) for r in want)
    per_class = {r.label: r["count"] for r in split_rows.groupBy("label").count().collect()}
    quotas = splits.split_quotas(per_class)
    assert sum(got.values()) == sum(train + validation for train, validation, _ in quotas.values())


def test_feature_chain_learns_from_train_rows_alone(spark, small_dir, split_rows, chain, tmp_path):
    held = split_rows.where(F.col("split") != splits.TRAIN)
    columns = ["split", schema.LABEL, features.FEATURES]
    want = chain.transform(held).select(*columns).collect()
    assert same_rows(training.feature_chain(spark, small_dir, interactions=True).collect(), want)
    one = held.limit(1)
    assert chain.transform(one).first()[features.FEATURES] in [r[features.FEATURES] for r in want]
    chain.write().save(f"{tmp_path}/chain")
    assert same_rows(PipelineModel.load(f"{tmp_path}/chain").transform(held).select(*columns).collect(), want)


def test_interactions_fit_is_the_penalised_optimum(split_rows, chain, coefficients):
    rows = chain.transform(split_rows.where(F.col("split") == splits.TRAIN)).select(features.FEATURES, schema.LABEL).collect()
    x, y = matrix(rows), np.array([r.label for r in rows])
    assert x.shape[1] == len(coefficients)
    p = 1 / (1 + np.exp(-x @ coefficients))
    step = np.linalg.solve(np.eye(x.shape[1]) + (x * (p * (1 - p))[:, None]).T @ x, coefficients + x.T @ (p - y))
    assert np.max(np.abs(step)) < 1e-6


def test_scores_and_decisions_follow_the_coefficients(spark, small_dir, split_rows, chain, coefficients):
    got = training.predict_label(spark, small_dir).collect()
    rows = chain.transform(split_rows).select("split", schema.LABEL, features.FEATURES).collect()
    scores = 1 / (1 + np.exp(-matrix(rows) @ coefficients))
    key = lambda r: (r[0], r[1], r[2])
    want = sorted(((r.split, r.label, float(s)) for r, s in zip(rows, scores)), key=key)
    got = sorted(got, key=key)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g.score for g in got], [w[2] for w in want], rtol=0, atol=1e-6)
    assert all(g.prediction == int(g.score > 0.5) for g in got)


def test_boosted_trees_report_every_split(spark, small_dir, split_rows):
    got = {r.split: r for r in training.gbt_fit(spark, small_dir, max_iter=4, max_depth=3).collect()}
    sizes = {r.split: r["count"] for r in split_rows.groupBy("split").count().collect()}
    assert {s: r.n_rows for s, r in got.items()} == sizes
    assert got["train"].roc_auc > 0.6 and all(0 <= r.average_precision <= 1 for r in got.values())


def test_bands_at_their_edges(spark):
    t = 0.380669721
    scores = [0.38, t, 0.43, 0.44, 0.3812, None, float("nan")]
    df = spark.createDataFrame([(i, s, t) for i, s in enumerate(scores)], "i int, s double, t double")
    got = df.select("i", *[c.alias(n) for n, c in decisions.risk_band("s", "t").items()]).orderBy("i").collect()
    bands = ["BELOW THRESHOLD", "SCREENING RANGE", "SCREENING RANGE", "ABOVE THRESHOLD", "SCREENING RANGE", None, None]
    states = {"BELOW THRESHOLD": "success", "SCREENING RANGE": "warning", "ABOVE THRESHOLD": "error", None: None}
    assert [r.risk_band for r in got] == bands
    assert [r.risk_state for r in got] == [states[b] for b in bands]
    assert got[4].risk_pct == "38.1%" and got[5].risk_pct is None and got[6].explanation is None
