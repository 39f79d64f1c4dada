"""Classifier fits: optimality of the penalised logistic fit, exact reload of a saved chain."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskscreen.operators import features, models


@pytest.fixture(scope="module")
def linear_rows(spark):
    # Made up for the test: three features, labels from a noisy logistic rule.
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        x = [rng.gauss(0, 1), rng.gauss(0, 2), float(rng.random() < 0.5)]
        z = 0.8 * x[0] - 0.3 * x[1] + 0.5 * x[2] - 0.2
        rows.append((x, int(rng.random() < 1 / (1 + np.exp(-z))), rng.choice([0.5, 1.0, 2.0])))
    return spark.createDataFrame(rows, "features array<double>, label int, w double"), rows


@pytest.mark.parametrize("weighted", [False, True])
def test_newton_fit_is_the_penalised_optimum(linear_rows, weighted):
    df, rows = linear_rows
    c = 1.0
    est = models.PenalizedLogisticRegression(weightCol="w" if weighted else "", C=c)
    fitted = est._fit(df)
    beta = np.array([fitted.intercept, *fitted.coefficients])
    x = np.array([[1.0, *r[0]] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.array([r[2] for r in rows]) if weighted else np.ones(len(rows))
    p = 1 / (1 + np.exp(-x @ beta))
    grad = beta + c * x.T @ (w * (p - y))
    assert np.max(np.abs(grad)) < 1e-6


def test_scores_match_numpy(linear_rows):
    df, rows = linear_rows
    fitted = models.PenalizedLogisticRegression()._fit(df)
    got = [r.score for r in fitted.transform(df).collect()]
    x = np.array([r[0] for r in rows])
    want = 1 / (1 + np.exp(-(x @ np.array(fitted.coefficients) + fitted.intercept)))
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_saved_chain_reloads_with_identical_scores(spark, tmp_path):
    # Made up for the test: a tiny table with the feature roles of a two-column chain.
    rows = [(float(i % 7), None if i % 9 == 0 else float(i % 3), ["x", "y", "z"][i % 3], int(i % 4 == 0))
            for i in range(120)]
    df = spark.createDataFrame(rows, "a double, b double, c string, label int")
    stages = [
        features.MedianImputer(["a", "b"]),
        features.StandardScaler(["a", "b"]),
        features.OneHotEncoder(["c"], dropFirst=True),
        features.PairwiseProducts(["a", "b"], features.PRODUCTS),
        features.FeatureAssembler(["a", "b"], features.PRODUCTS, [], features.ONEHOT, []),
        models.PenalizedLogisticRegression(),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.write().overwrite().save(str(tmp_path / "chain"))
    reloaded = PipelineModel.load(str(tmp_path / "chain"))
    before = model.transform(df).select(features.FEATURES, models.SCORE).collect()
    after = reloaded.transform(df).select(features.FEATURES, models.SCORE).collect()
    assert before == after


def test_cached_blocks_leave_out_products_and_pack_flags(spark):
    # Made up for the test: five numbers, their ten products and twenty flags.
    rng = np.random.default_rng(2)
    v, flags = rng.normal(size=(500, 5)), rng.integers(0, 2, (500, 20))
    i, j = np.triu_indices(5, 1)
    x = np.hstack([v, v[:, i] * v[:, j], flags])
    y = rng.integers(0, 2, 500)
    df = spark.createDataFrame([(a.tolist(), float(b), 1.0) for a, b in zip(x, y)], "x array<double>, y double, w double")
    blocks = models.feature_blocks(df, 5)
    held = sum(len(r.bits) + len(r.x) for r in blocks.collect())
    assert held == 500 * (5 * 8 + 20) < x.nbytes / 4
    beta = rng.normal(size=36) / 10
    grad, hess = models.newton_terms(blocks, beta, 36, 5)
    xt = np.hstack([np.ones((500, 1)), x])
    s = 1 / (1 + np.exp(-xt @ beta))
    assert np.allclose(grad, xt.T @ (s - y)) and np.allclose(hess, (xt * (s * (1 - s))[:, None]).T @ xt)


def test_products_are_multiplied_by_the_model_with_equal_scores(spark):
    # Made up for the test: three numbers whose products matter, and a flag.
    rng = np.random.default_rng(4)
    rows = [(*map(float, v), float(f), int(v[0] * v[1] > 0)) for v, f in zip(rng.normal(size=(300, 3)), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "a double, b double, c double, f double, label int")
    stages = [features.PairwiseProducts(["a", "b", "c"]),
              features.FeatureAssembler(["a", "b", "c"], features.PRODUCTS, ["f"], None, []),
              models.PenalizedLogisticRegression(productsOf=3)]
    model = Pipeline(stages=stages).fit(df)
    scored = model.transform(df)
    fitted = model.stages[-1]
    plain = models.linear_score(F.col(features.FEATURES), fitted.coefficients, fitted.intercept)
    assert len(fitted.coefficients) == 7
    assert all(r.score == r.plain for r in scored.select("score", plain.alias("plain")).collect())
    plan = scored.select("score")._jdf.queryExecution().optimizedPlan().toString()
    assert "flatten" not in plan
