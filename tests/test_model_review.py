"""Calibration, replayed thresholds and paired comparisons on small built score logs."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscreen.operators import isotonic, outcomes
from riskscreen.plans import model_review

LOG = "score_id long, request_id long, model_name string, risk_score double, threshold_used double, scored_at timestamp"
FOLLOWUPS = "followup_id long, request_id long, outcome int, observed_at timestamp"


def labelled(spark, rows):
    return spark.createDataFrame(rows, "model_name string, risk_score double, label int")


def test_falling_rates_are_pooled(spark):
    rows = [("m", 0.2, 1), ("m", 0.3, 0), ("m", 0.3, 0), ("m", 0.5, 1)]
    got = {r.risk_score: r.calibrated_risk for r in model_review.calibration_map(labelled(spark, rows)).collect()}
    assert got == pytest.approx({0.2: 1 / 3, 0.3: 1 / 3, 0.5: 1.0})


def test_ranges_give_the_fit_of_the_whole(spark, monkeypatch):
    # Made up for the test: one model with far more scores than a range takes.
    rng = random.Random(5)
    rows = [("m", round(s := rng.random(), 3), int(rng.random() < s)) for _ in range(4000)]
    monkeypatch.setattr(isotonic, "POINTS_PER_RANGE", 50)
    got = model_review.calibration_map(labelled(spark, rows)).orderBy("risk_score").toPandas()
    number = isotonic.pooled(got["n_positive"].to_numpy(), got["n_rows"].to_numpy())
    sums = got.groupby(number)[["n_positive", "n_rows"]].transform("sum")
    assert np.allclose(got["calibrated_risk"], sums["n_positive"] / sums["n_rows"], rtol=0, atol=1e-15)
    assert got["calibrated_risk"].is_monotonic_increasing
    assert (got["n_rows"] * got["calibrated_risk"]).sum() == pytest.approx(got["n_positive"].sum())


@pytest.fixture
def stored(spark, tmp_path):
    """Writes a score log and outcome reports and returns their folder."""

    def store(name, log, reports):
        spark.createDataFrame(log, LOG).write.parquet(f"{tmp_path}/{name}/score_log.parquet")
        spark.createDataFrame(reports, FOLLOWUPS).write.parquet(f"{tmp_path}/{name}/followups.parquet")
        return f"{tmp_path}/{name}"

    return store


def test_later_reports_leave_earlier_thresholds_alone(spark, stored):
    # Made up for the test: January scores with outcomes, one of them corrected in March.
    log = [(i, i, "m", i / 10, 0.5, datetime(2025, 1 + (i > 5), 10)) for i in range(1, 11)]
    log += [(20, 20, "m", 0.4, 0.5, datetime(2025, 4, 2))]
    reports = [(i, i, int(i in (3, 5, 9, 10)), datetime(2025, 2 + (i > 5), 1, 0, 0, int(i != 1))) for i in range(1, 11)]
    reports += [(20, 20, 1, datetime(2025, 5, 1))]
    columns = ["month", "n_known", "threshold"]
    run = lambda folder: {r.month.month: tuple(r)[1:] for r in model_review.threshold_backtest(spark, folder).select(*columns).collect()}
    before = run(stored("before", log, reports))
    after = run(stored("after", log, [*reports, (30, 5, 0, datetime(2025, 3, 20))]))
    assert set(before) == {1, 2, 4}
    assert before[1] == before[2] == (0, None)
    assert before[4][0] == 10
    assert {m: before[m] for m in (1, 2)} == {m: after[m] for m in (1, 2)}
    assert before[4] != after[4]


def test_outcome_history_counts_reports_from_the_next_month(spark):
    # Made up for the test: two reports in March, the later one counts, and a correction in May.
    at = [(1, 7, 0, datetime(2025, 3, 1)), (2, 7, 1, datetime(2025, 3, 9)), (3, 7, 0, datetime(2025, 5, 2)), (4, 7, None, datetime(2025, 6, 1))]
    got = outcomes.outcome_history(spark.createDataFrame(at, FOLLOWUPS)).orderBy("known_from").collect()
    assert [(r.outcome, r.known_from.month, r.known_until and r.known_until.month) for r in got] == [(1, 4, 6), (0, 6, None)]


def test_pairs_follow_the_recall_law(spark, small_dir):
    rows = model_review.compare_deployed_models(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert r.model_a < r.model_b
        assert (r.recall_a - r.recall_b) * r.n_positive == pytest.approx(r.caught_only_a - r.caught_only_b)


def test_requests_of_one_model_change_no_pair(spark, stored):
    # Made up for the test: two models on three shared requests; the second log adds requests of one model.
    day = datetime(2025, 1, 5)
    log = [(10 * r + m, r, f"m{m}", (r + m) / 6, 0.5, day) for r in range(1, 4) for m in (1, 2)]
    alone = [(100 + r, 50 + r, "m1", 0.9, 0.5, day) for r in range(5)]
    reports = [(r, r, r % 2, day) for r in [1, 2, 3, *range(50, 55)]]
    a = model_review.compare_deployed_models(spark, stored("shared", log, reports)).collect()
    b = model_review.compare_deployed_models(spark, stored("alone", log + alone, reports)).collect()
    assert a == b and a[0].n_requests == 3


def test_newest_score_of_a_request_counts(spark):
    rows = [(1, "a", 5, 0.1, datetime(2025, 1, 2)), (1, "a", 6, 0.2, datetime(2025, 1, 2)), (1, "b", 7, 0.3, datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "request_id long, model_name string, score_id long, risk_score double, scored_at timestamp")
    got = model_review.shared_requests(df.withColumns({"threshold_used": F.lit(0.5), "label": F.lit(1)})).collect()
    assert [(r.a.score, r.b.score) for r in got] == [(0.2, 0.3)]
