"""Resolving outcome reports and redelivered requests, and labelling logged scores.

Each is one hash aggregate keyed by request_id: partial aggregation collapses
repeats on the map side, and a request's reports are few, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.decisions import valid_score


def latest_outcomes(followups: DataFrame) -> DataFrame:
    """One current outcome per request: the latest non-null report.

    Reports sharing the latest time resolve to 1 if any of them is 1, because the
    struct maximum compares observed_at first and outcome second.
    """
    reported = followups.where(F.col("outcome").isNotNull())
    latest = reported.groupBy("request_id").agg(
        F.max(F.struct(F.col("observed_at"), F.col("outcome").cast("int").alias("outcome"))).alias("_latest"),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return latest.select(
        "request_id",
        F.col("_latest.outcome").alias("outcome"),
        F.col("_latest.observed_at").alias("observed_at"),
        "n_reports",
    )


def label_scores(score_log: DataFrame, followups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Logged scores with a value, labelled by their request's current outcome.

    The `keep` columns of the score log pass through after the label.
    """
    columns = ["score_id", "request_id", "model_name", "threshold_used", "risk_score"]
    scores = score_log.where(valid_score("risk_score")).select(*columns, *keep)
    outcomes = latest_outcomes(followups).select("request_id", F.col("outcome").alias("label"))
    return scores.join(outcomes, "request_id").select(*columns, "label", *keep)


def outcome_history(followups: DataFrame) -> DataFrame:
    """What was known of a request's outcome at the start of each month, as changes.

    One row per request and month whose start found a newer report than the month before:
    request_id, outcome, known_from (first day of that month) and known_until (the next
    change, exclusive; null for the current outcome). Reports of the same time resolve to 1
    if any of them is 1.
    """
    reported = followups.where(F.col("outcome").isNotNull())
    known_from = F.add_months(F.trunc("observed_at", "month"), 1)
    latest = reported.groupBy("request_id", known_from.alias("known_from")).agg(
        F.max(F.struct("observed_at", F.col("outcome").cast("int").alias("outcome"))).alias("_latest")
    )
    after = Window.partitionBy("request_id").orderBy("known_from")
    return latest.select(
        "request_id", F.col("_latest.outcome").alias("outcome"), "known_from",
        F.lead("known_from").over(after).alias("known_until"),
    )


def dedupe_requests(requests: DataFrame, key: str = "request_id", time_col: str = "received_at") -> DataFrame:
    """One row per request id: its earliest delivery, all columns as sent.

    The minimum of a struct led by the arrival time picks the first delivery and
    breaks any remaining tie on the other columns, so the result does not depend
    on row order or partitioning.
    """
    others = [c for c in requests.columns if c not in (key, time_col)]
    first = requests.groupBy(key).agg(F.min(F.struct(time_col, *others)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in [time_col, *others]]).select(*requests.columns)


def request_sites(requests: DataFrame) -> DataFrame:
    """The submitting site of each request id (all deliveries share it)."""
    return requests.groupBy("request_id").agg(F.min("site_code").alias("site_code"))
