"""Fitted feature values against pandas over small built tables."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskscreen.operators import features


@pytest.fixture(scope="module")
def table(spark):
    # Made up for the test: numbers with nulls, flags with a tie, categories with nulls and a rare value.
    rng = random.Random(7)
    rows = []
    for i in range(301):
        a = None if i % 17 == 0 else round(rng.uniform(-5, 50), 3)
        b = None if i % 5 == 0 else float(rng.randint(0, 9))
        flag = None if i % 11 == 0 else float(i % 2)
        cat = None if i % 13 == 0 else rng.choice(["north", "south", "east", "west", "Zed"])
        rows.append((a, b, flag, cat, int(rng.random() < 0.35)))
    pdf = pd.DataFrame(rows, columns=["a", "b", "flag", "cat", "label"])
    return spark.createDataFrame(rows, "a double, b double, flag double, cat string, label int"), pdf


def test_exact_median(table):
    df, pdf = table
    got = {r.feature: r.median for r in features.MedianImputer(["a", "b"]).medians_frame(df).collect()}
    assert got["a"] == pytest.approx(pdf["a"].median())
    assert got["b"] == pytest.approx(pdf["b"].median())


def test_approximate_median_within_rank_error(table):
    df, pdf = table
    err = 0.01
    got = {r.feature: r.median for r in features.MedianImputer(["a"], relativeError=err).medians_frame(df).collect()}
    values = np.sort(pdf["a"].dropna().to_numpy())
    rank = np.searchsorted(values, got["a"], side="right")
    assert abs(rank - len(values) / 2) <= err * len(values) + 1


def test_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (1.0,), (0.0,), (None,)], "flag double")
    assert features.ModeImputer(["flag"]).modes_frame(df).first().mode == 0.0


def test_scaler_uses_population_deviation_after_imputation(table):
    df, pdf = table
    imputed = features.MedianImputer(["a"])._fit(df).transform(df)
    got = features.StandardScaler(["a"]).stats_frame(imputed).first()
    filled = pdf["a"].fillna(pdf["a"].median())
    assert got.mean == pytest.approx(filled.mean())
    assert got.scale == pytest.approx(filled.std(ddof=0))


@pytest.mark.parametrize("drop_first", [False, True])
def test_one_hot_slots(table, drop_first):
    df, pdf = table
    slots = features.OneHotEncoder(["cat"], dropFirst=drop_first).slots_frame(df).collect()
    categories = sorted(pdf["cat"].dropna().unique()) + [None]
    want = categories[1:] if drop_first else categories
    assert [r.category for r in sorted(slots, key=lambda r: r.slot)] == want


def test_one_hot_unseen_value_gives_zeros(spark, table):
    df, _ = table
    model = features.OneHotEncoder(["cat"], dropFirst=False)._fit(df)
    unseen = spark.createDataFrame([("nowhere",)], "cat string")
    row = model.transform(unseen).first()
    assert sum(row[features.ONEHOT]) == 0


def test_target_encoding_is_smoothed_rate(table):
    df, pdf = table
    m = 20.0
    got = {r.cat: r.rate for r in features.TargetEncoder("cat", smoothing=m).rates_frame(df).collect()}
    prior = pdf["label"].mean()
    for cat, grp in pdf.dropna(subset=["cat"]).groupby("cat"):
        assert got[cat] == pytest.approx((grp["label"].sum() + m * prior) / (len(grp) + m))
    assert got[None] == pytest.approx(prior)


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0], [5.0], [2.0, 2.0, 2.0, 7.0, 7.0], [-0.5, 3.25, -7.0]])
def test_exact_median_small_cases(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "a double")
    got = features.MedianImputer(["a"]).medians_frame(df).first().median
    assert got == pytest.approx(float(np.median(values)))


def test_median_ranks_only_values_near_the_middle(spark, monkeypatch):
    ranked = []
    totals = features.descending_running_totals
    monkeypatch.setattr(features, "descending_running_totals", lambda counts, *a: ranked.append(counts.count()) or totals(counts, *a))
    df = spark.range(20_000).select((F.col("id") * F.col("id")).cast("double").alias("a"))
    assert features.MedianImputer(["a"]).medians_frame(df).first().median == (9_999**2 + 10_000**2) / 2
    assert ranked[0] < 1_000


def test_median_of_all_null_column_fails_naming_it(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "empty_col double, b double")
    with pytest.raises(Exception, match="empty_col"):
        features.MedianImputer(["empty_col", "b"]).medians_frame(df).collect()


def test_medians_of_two_columns(table):
    df, pdf = table
    got = {r.feature: r.median for r in features.MedianImputer(["a", "b"]).medians_frame(df).collect()}
    assert got["a"] == pytest.approx(pdf["a"].median())
    assert got["b"] == pytest.approx(pdf["b"].median())


def test_constant_column_in_several_partitions_has_scale_one(spark):
    df = spark.range(147).repartition(3).selectExpr("1.0D as a", "cast(id as double) as b")
    got = {r.feature: r.scale for r in features.StandardScaler(["a", "b"]).stats_frame(df).collect()}
    assert got["a"] == 1.0 and got["b"] == pytest.approx(np.std(range(147)))


def test_products_of_scaled_columns_follow_their_order(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "a double, b double, c double")
    got = features.PairwiseProducts(["a", "b", "c"]).transform(df).first()[features.PRODUCTS]
    assert list(got) == [6.0, 10.0, 15.0]


def test_vocabularies_of_any_size(spark):
    # Made up for the test: 10,001 countries, the first with two records, and one record without a country.
    rows = spark.range(10_001).selectExpr("concat('land ', id) as land", "cast(id % 2 as int) as label")
    rows = rows.unionByName(spark.createDataFrame([("land 0", 1), (None, 1)], "land string, label int"))
    slots = {r.category: r.slot for r in features.OneHotEncoder(["land"], dropFirst=False).slots_frame(rows).collect()}
    names = sorted(f"land {i}" for i in range(10_001))
    assert slots == {name: i for i, name in enumerate([*names, None])}
    rates = {r.land: r for r in features.TargetEncoder("land", smoothing=20.0).rates_frame(rows).collect()}
    prior = 5002 / 10_003
    assert len(rates) == 10_002 and rates[None].rate == pytest.approx(prior) and rates[None].n_rows == 10_003
    assert rates["land 0"].rate == pytest.approx((1 + 20 * prior) / 22)
