"""Input drift and input importance on small built tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import features, models
from riskscreen.plans import model_inputs


def shift_of(spark, trained, asked, kind):
    counts = [model_inputs.value_counts(spark.createDataFrame([(v,) for v in vs], f"x {kind}"), [], ("x",), kind)
              for vs in (trained, asked)]
    distance = model_inputs.number_shift if kind == "double" else model_inputs.category_shift
    return distance(*counts, []).first()["shift"]


@pytest.mark.parametrize("trained, asked, want", [
    ([1.0, 2.0, 2.0], [1.0, 2.0, 2.0, 1.0, 2.0, 2.0], 0.0),
    ([1.0, 2.0], [5.0, 6.0], 1.0),
    ([5.0, 6.0], [1.0, 2.0], 1.0),
    ([1.0, 2.0, 3.0, 4.0], [0.0, 5.0], 0.5),
    ([1.0, 3.0, 3.5, 9.0], [2.0, 10.0], 0.5),
])
def test_largest_distance_of_numbers(spark, trained, asked, want):
    assert shift_of(spark, trained, asked, "double") == pytest.approx(want)


@pytest.mark.parametrize("trained, asked, want", [
    (["a", "b"], ["b", "a"], 0.0), (["a"], ["A"], 1.0), (["a", "b"], ["a", "c"], 0.5),
])
def test_half_the_summed_difference_of_texts(spark, trained, asked, want):
    assert shift_of(spark, trained, asked, "string") == pytest.approx(want)


@pytest.mark.parametrize("n", [1, 2, 37])
def test_exchange_keeps_every_row_once(spark, n):
    rows = spark.createDataFrame([(i % 5, float(i)) for i in range(n)], "a int, b double")
    for _, part in model_inputs.exchanged(rows, 3, 7).select("shuffle", "own.b", F.col("other.b").alias("c")).toPandas().groupby("shuffle"):
        assert sorted(part["b"]) == sorted(part["c"]) == [float(i) for i in range(n)]
        assert n == 1 or (part["b"] != part["c"]).all()


def test_only_an_input_that_the_model_uses_matters(spark):
    # Made up for the test: the label follows age alone, and one input is the same everywhere.
    rng = random.Random(2)
    roles = schema.FeatureSpec().role_columns()
    rows = []
    for _ in range(300):
        r = {c: rng.random() for c in schema.NUMERIC_FEATURES} | {c: float(rng.random() < 0.5) for c in schema.BINARY_FEATURES}
        r |= {c: rng.choice("xy") for c in schema.CATEGORICAL_FEATURES} | {"bmi": 3.0}
        rows.append((*[r[c] for c in roles], int(r["age"] > 0.7)))
    kinds = [f"{c} {'string' if c in schema.CATEGORICAL_FEATURES else 'double'}" for c in roles]
    df = spark.createDataFrame(rows, ", ".join([*kinds, "label int"]))
    stages = [features.FeatureAssembler(["age", "bmi"], None, [], None, []), models.PenalizedLogisticRegression()]
    model = models.Pipeline(stages=stages).fit(df)
    got = {r.input: r for r in model_inputs.importance_of_inputs(model, df, shuffles=2).collect()}
    assert set(got) == set(schema.SCORING_INPUTS)
    assert got["age"].importance > 0.3
    assert all(r.importance == 0.0 for i, r in got.items() if i != "age")
    assert got["age"].baseline == pytest.approx(1.0)


def test_average_precision_of_exchanged_rows_in_many_parts(spark, monkeypatch):
    # Made up for the test: scores with ties, cut into several ranges.
    monkeypatch.setattr(model_inputs, "PART_ROWS", 50)
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        r = {c: float(rng.randrange(9)) for c in (*schema.NUMERIC_FEATURES, *schema.BINARY_FEATURES)}
        r |= {c: rng.choice("xyz") for c in schema.CATEGORICAL_FEATURES}
        rows.append((*[r[c] for c in schema.FeatureSpec().role_columns()], int(r["age"] * r["bmi"] + (r["diet"] == "x") * 9 > 20)))
    kinds = [f"{c} {'string' if c in schema.CATEGORICAL_FEATURES else 'double'}" for c in schema.FeatureSpec().role_columns()]
    df = spark.createDataFrame(rows, ", ".join([*kinds, "label int"]))
    model = models.Pipeline(stages=[
        features.OneHotEncoder(["diet", "sex"]), features.PairwiseProducts(["age", "bmi"]),
        features.FeatureAssembler(["age", "bmi"], features.PRODUCTS, ["smoking"]), models.PenalizedLogisticRegression(productsOf=2),
    ]).fit(df)
    got = {r.input: r for r in model_inputs.importance_of_inputs(model, df, shuffles=1).collect()}
    precision = models.AveragePrecisionEvaluator().evaluate
    pairs = model_inputs.exchanged(df, 1, schema.SEED)
    for name in ("bmi", "diet", "income"):
        swapped = pairs.select("own.*", F.col(f"other.{name}").alias("new")).withColumn(name, F.col("new"))
        assert got[name].shuffled == pytest.approx(precision(model.transform(swapped)), abs=1e-12)
    assert got["bmi"].baseline == pytest.approx(precision(model.transform(df)), abs=1e-12)
