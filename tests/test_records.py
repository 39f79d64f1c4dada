"""Label checks, roles, lookups, run tracking, registry and risk bands on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from riskscreen import schema
from riskscreen.operators import cleaning, splits
from riskscreen.plans import intake, registry, training


def test_every_offending_label_is_listed_in_order(spark):
    df = spark.range(25).selectExpr("cast(id + 2 as int) as y").union(spark.createDataFrame([(None,), (1,)], "y int"))
    with pytest.raises(ValueError) as error:
        cleaning.check_labels(df, "y")
    assert str(error.value).endswith("found: " + ", ".join([*map(str, range(2, 27)), "null"]))


def test_names_are_normalised_and_collisions_fail(spark):
    df = spark.createDataFrame([(1, 2)], "` Heart Rate ` int, Age int")
    assert cleaning.normalize_columns(df).columns == ["heart_rate", "age"]
    with pytest.raises(ValueError, match="both normalise"):
        cleaning.normalize_columns(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))


def test_role_selection_keeps_label_then_roles(spark, small_dir):
    columns = intake.select_by_role(spark, small_dir).columns
    spec = schema.FeatureSpec()
    assert columns == [spec.label, *spec.numeric, *spec.binary, *spec.categorical] and len(columns) == 26


def test_geography_is_joined_with_defaults(spark):
    geo = spark.createDataFrame([("Peru", "South America", "Southern Hemisphere")], "country string, continent string, hemisphere string")
    asked = spark.createDataFrame([(1, "Peru"), (2, "peru"), (3, None)], "request_id bigint, country string")
    got = {r.request_id: (r.continent, r.hemisphere) for r in cleaning.geo_enrich(asked, geo).collect()}
    assert got == {1: ("South America", "Southern Hemisphere")} | {i: (schema.DEFAULT_CONTINENT, schema.DEFAULT_HEMISPHERE) for i in (2, 3)}


def test_country_rates_are_joined_with_the_prior(spark, small_dir):
    rates = {r.country: r.rate for r in training.target_encode_fit(spark, small_dir).collect()}
    rows = training.target_encode_apply(spark, small_dir).collect()
    assert rows and all(r.country_risk == pytest.approx(rates.get(r.country, rates[None])) for r in rows)


def test_profile_of_splits(spark):
    df = spark.createDataFrame([("train", 1), ("train", 0), ("validation", 1), ("test", 0)], "split string, label int")
    got = {r.split: (r.n_rows, r.n_positive, r.positive_rate) for r in splits.split_profile(df, "label").collect()}
    assert got == {"train": (2, 1, 0.5), "validation": (1, 1, 1.0), "test": (1, 0, 0.0), "train+validation": (3, 2, pytest.approx(2 / 3))}
