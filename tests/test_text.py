"""Text coercions on odd request values."""

from __future__ import annotations

import pytest

from riskscreen.functions import text


@pytest.mark.parametrize(
    "raw, want",
    [("12", 12.0), (" 3.5 ", 3.5), ("\t12\n", 12.0), ("\u000b5\f\r", 5.0), ("1\u00a0", None), ("+7", 7.0), ("-0.25", -0.25), (".5", 0.5), ("1e3", 1000.0), ("5.", 5.0),
     ("abc", None), ("", None), ("1,5", None), ("NaN", None), ("inf", None), (None, None), ("1 2", None)],
)
def test_parse_number(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "v string").select(text.parse_number("v").alias("x")).first().x
    assert got == want


@pytest.mark.parametrize(
    "raw, want",
    [("1", 1), ("0", 0), ("yes", 1), ("No", 0), (" TRUE ", 1), ("f", 0), ("maybe", None), ("2", None), (None, None)],
)
def test_parse_flag(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "v string").select(text.parse_flag("v").alias("x")).first().x
    assert got == want


@pytest.mark.parametrize(
    "raw, valid, parts",
    [("120/80", True, (120.0, 80.0)), (" 120 / 80 ", True, (120.0, 80.0)), ("140/90/60", False, (140.0, 90.0)),
     ("120", False, (None, None)), ("a/b", False, (None, None)), (None, False, (None, None)),
     ("120.5/80", False, (120.5, 80.0))],
)
def test_blood_pressure_pair(spark, raw, valid, parts):
    df = spark.createDataFrame([(raw,)], "v string")
    sys_bp, dia_bp = text.pair_parts(text.strip_spaces("v"))
    row = df.select(text.pair_is_valid("v").alias("ok"), sys_bp.alias("s"), dia_bp.alias("d")).first()
    assert row.ok is valid
    assert (row.s, row.d) == parts


def test_strip_spaces_removes_every_space(spark):
    got = spark.createDataFrame([(" 1 2 0 / 8 0 ",)], "v string").select(text.strip_spaces("v").alias("x")).first().x
    assert got == "120/80"
