"""Curve metrics against brute force over small hand-built score sets."""

from __future__ import annotations

import math

import pytest

from riskscreen.operators import curves


def _rows():
    # Made up for the test: ties across classes, a NaN and a null score, a group with no positives.
    return [
        ("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.8, 1), ("a", 0.7, 0), ("a", 0.6, 1), ("a", 0.6, 0), ("a", 0.5, 0),
        ("a", 0.4, 1), ("a", 0.3, 0), ("a", 0.3, 0), ("a", float("nan"), 1), ("a", None, 0),
        ("b", 0.2, 0), ("b", 0.1, 0), ("b", 0.1, 0),
        ("c", 0.5, 1), ("c", 0.5, 0), ("c", 0.5, 1),
    ]


def _valid(rows, g):
    return [(s, y) for m, s, y in rows if m == g and s is not None and not math.isnan(s)]


def brute_threshold(pairs, floor):
    p = sum(y for _, y in pairs)
    best = None
    for t in sorted({s for s, _ in pairs}):
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y == 0)
        prec = tp / (tp + fp)
        if prec >= floor:
            return t, (tp / p if p else 1.0), prec
    return best or (1.0, 0.0, 1.0)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(pairs):
    p = sum(y for _, y in pairs)
    if p == 0:
        return None
    ap, last_recall = 0.0, 0.0
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y == 0)
        recall = tp / p
        ap += (recall - last_recall) * tp / (tp + fp)
        last_recall = recall
    return ap


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(_rows(), "model_name string, risk_score double, label int")


@pytest.mark.parametrize("floor", [0.0, 0.3, 0.4, 0.5, 0.67, 1.0])
def test_threshold_at_precision(spark, labelled, floor):
    curve = curves.count_curve(labelled, ["model_name"])
    got = {r.model_name: r for r in curves.threshold_at_precision(curve, ["model_name"], floor).collect()}
    for g in ("a", "b", "c"):
        t, rec, prec = brute_threshold(_valid(_rows(), g), floor)
        assert got[g].threshold == pytest.approx(t)
        assert got[g].recall == pytest.approx(rec)
        assert got[g].precision == pytest.approx(prec)


def test_roc_auc_and_average_precision(spark, labelled):
    curve = curves.count_curve(labelled, ["model_name"])
    got = {r.model_name: r for r in curves.curve_summary(curve, ["model_name"]).collect()}
    for g in ("a", "b", "c"):
        pairs = _valid(_rows(), g)
        want_auc, want_ap = brute_auc(pairs), brute_ap(pairs)
        if want_auc is None:
            assert got[g].roc_auc is None or math.isnan(got[g].roc_auc)
        else:
            assert got[g].roc_auc == pytest.approx(want_auc)
        if want_ap is None:
            assert got[g].average_precision is None or math.isnan(got[g].average_precision) or got[g].average_precision == 0
        else:
            assert got[g].average_precision == pytest.approx(want_ap)


def test_recall_never_rises_with_the_floor(spark, labelled):
    curve = curves.count_curve(labelled, ["model_name"])
    table = curves.precision_floor_table(curve, ["model_name"], [0.1, 0.3, 0.5, 0.7, 0.9]).collect()
    for g in ("a", "b", "c"):
        recalls = [r.recall for r in sorted((r for r in table if r.model_name == g), key=lambda r: r.precision_floor)]
        assert all(x >= y for x, y in zip(recalls, recalls[1:]))


def test_binned_auc_is_close_to_exact(spark):
    # Made up for the test: 2,000 scores on a grid, labels correlated with the score.
    rows = [("m", (i % 997) / 997.0, int((i * 7919) % 1000 < (i % 997))) for i in range(2000)]
    df = spark.createDataFrame(rows, "model_name string, risk_score double, label int")
    exact = curves.curve_summary(curves.count_curve(df, ["model_name"]), ["model_name"]).first().roc_auc
    binned = curves.roc_auc_binned(df, ["model_name"], 200).first()
    approx = [v for k, v in binned.asDict().items() if "auc" in k][0]
    assert approx == pytest.approx(exact, abs=0.01)
