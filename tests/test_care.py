"""Worklists, missed groups and event-free curves on small built tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from riskscreen.plans import care

LOG = "score_id long, request_id long, model_name string, risk_score double, threshold_used double, scored_at timestamp"
REQUESTS = "request_id long, received_at timestamp, site_code string, patient_ref string"
FOLLOWUPS = "followup_id long, request_id long, outcome int, observed_at timestamp"
START = datetime(2025, 1, 1)


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def test_share_without_event_falls_at_each_event(spark):
    rows = [("m", True, 1, 1), ("m", True, 2, 0), ("m", True, 2, 1), ("m", True, 3, 1), ("m", False, 9, 0)]
    timed = spark.createDataFrame(rows, "model_name string, flagged boolean, days int, label int")
    got = {r.days: (r.n_at_risk, r.n_events, r.event_free_share) for r in care.event_free_share(timed).collect()}
    assert got == {1: (4, 1, 0.75), 2: (3, 1, pytest.approx(0.5)), 3: (1, 1, 0.0)}
    assert care.event_free_share(timed.limit(0)).count() == 0


def test_only_the_newest_score_of_a_patient_counts(spark):
    # Made up for the test: patient a rises above the threshold, b falls below it, c has an outcome, two are nameless.
    requests = [(1, day(0), "s1", "a"), (2, day(5), "s2", "a"), (3, day(0), "s1", "b"), (4, day(5), "s1", "b"),
                (5, day(0), "s1", "c"), (6, day(0), "s1", None), (7, day(0), "s1", None)]
    log = [(1, 1, "m", 0.2, 0.5, day(1)), (2, 2, "m", 0.6, 0.5, day(6)), (3, 2, "m", 0.7, 0.5, day(7)),
           (4, 3, "m", 0.9, 0.5, day(1)), (5, 4, "m", 0.1, 0.5, day(6)), (6, 5, "m", 0.9, 0.5, day(1)),
           (7, 6, "m", 0.5, 0.5, day(1)), (8, 7, "m", 0.8, 0.5, day(1)), (9, 7, "m", None, 0.5, day(9)), (10, 99, "m", 0.9, 0.5, day(9))]
    reports = [(1, 5, 0, day(30)), (2, 2, None, day(30)), (3, 1, 1, day(30))]
    log, reports = spark.createDataFrame(log, LOG), spark.createDataFrame(reports, FOLLOWUPS)

    def run(rows):
        found = care.open_cases(log, spark.createDataFrame(rows, REQUESTS), reports).collect()
        return sorted((r.request_id, r.score_id, r.site_code, r.previous_score) for r in found)

    want = [(2, 3, "s2", 0.2), (6, 7, "s1", None), (7, 8, "s1", None)]
    assert run(requests) == want
    assert run([*requests, (2, day(8), "s9", "a"), (6, day(8), "s9", "a")]) == want


def test_a_group_that_is_missed_more_often_is_found(spark, small_dir, tmp_path):
    # Made up for the test: smokers are missed four times in five, others once in five.
    sent = spark.read.parquet(f"{small_dir}/screening_requests.parquet").orderBy("request_id").limit(1)
    ids = spark.range(200).withColumnRenamed("id", "request_id")
    smoker = "if(request_id % 2 = 0, 'yes', 'no')"
    sent.drop("request_id", "smoking").crossJoin(ids).selectExpr("*", f"{smoker} as smoking").write.parquet(f"{tmp_path}/screening_requests.parquet")
    missed = "if(request_id % 2 = 0, request_id % 10 < 8, request_id % 10 = 1)"
    ids.selectExpr(
        "request_id as score_id", "request_id", "'m' as model_name", f"double(if({missed}, 0.1, 0.9)) as risk_score",
        "double(0.5) as threshold_used", "timestamp'2025-01-01' as scored_at",
    ).write.parquet(f"{tmp_path}/score_log.parquet")
    ids.selectExpr("request_id as followup_id", "request_id", "1 as outcome", "timestamp'2025-02-01' as observed_at").write.parquet(f"{tmp_path}/followups.parquet")
    got = care.weak_groups(spark, str(tmp_path)).collect()
    assert {("smoking", "1")} == {(r.input_a, r.value_a) for r in got if r.input_b is None}
    assert all(("smoking", "1") in ((r.input_a, r.value_a), (r.input_b, r.value_b)) for r in got)
    assert {(r.n_positive, r.miss_rate, r.other_miss_rate) for r in got} == {(100, 0.8, 0.2)}
