"""Stratified splits on a built table: exact class shares, determinism, disjoint folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import splits


def _table(spark, n_pos=137, n_neg=263):
    rows = [(f"p{i:05d}", 1) for i in range(n_pos)] + [(f"n{i:05d}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "patient_id string, label int")


def test_split_keeps_class_shares(spark):
    df = _table(spark)
    got = splits.stratified_split(df).groupBy("split", "label").count().collect()
    counts = {(r.split, r.label): r["count"] for r in got}
    for label, n in ((1, 137), (0, 263)):
        train = counts[(splits.TRAIN, label)]
        val = counts[(splits.VALIDATION, label)]
        test = counts[(splits.TEST, label)]
        assert train + val + test == n
        assert abs(train - 0.7 * n) <= 1
        assert abs(val - test) <= 1


def test_split_is_seeded_and_repeatable(spark):
    df = _table(spark)
    a = {r.patient_id: r.split for r in splits.stratified_split(df).collect()}
    b = {r.patient_id: r.split for r in splits.stratified_split(df.repartition(7)).collect()}
    c = {r.patient_id: r.split for r in splits.stratified_split(df, spec=schema.SplitSpec(seed=7)).collect()}
    assert a == b
    assert a != c


def test_folds_cover_train_rows_once_and_balance_labels(spark):
    df = _table(spark)
    folded = splits.assign_folds(splits.stratified_split(df), 3)
    train_ids = splits.stratified_split(df).where(F.col("split") == splits.TRAIN).select("patient_id")
    assert folded.count() == train_ids.count() == folded.select("patient_id").distinct().count()
    per_fold = {(r.fold, r.label): r["count"] for r in folded.groupBy("fold", "label").count().collect()}
    for label in (0, 1):
        sizes = [per_fold[(f, label)] for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
