"""Reviews of deployed models: calibrated risks, replayed thresholds, paired comparisons.

All jobs read `score_log` and `followups`. The SQL constants state the same results in
plain SQL; tests run them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.functions.decisions import valid_score
from riskscreen.operators import curves, outcomes
from riskscreen.operators.isotonic import isotonic_fit
from riskscreen.plans.monitoring import LABELLED_SCORES_SQL
from riskscreen.session import materialize, work_dir
from riskscreen.sources.tables import read_table

FLOOR = 0.40


def _share(part: Column, whole: Column) -> Column:
    """part / whole, and 0 where nothing is counted."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def calibration_map(labelled: DataFrame) -> DataFrame:
    """Per model and distinct score: rows, positives, and the calibrated risk.

    The calibrated risk is the non-decreasing function of the score that fits the labels
    with the least squared error.
    """
    score = F.col("risk_score") + F.lit(0.0)  # -0.0 counts as 0.0
    points = labelled.groupBy("model_name", score.alias("risk_score")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_positive")
    )
    return isotonic_fit(points, ["model_name"], "risk_score", "n_positive", "n_rows", "calibrated_risk")


def calibrate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A monotone map from each deployed model's scores to observed risk, stored per model and read back."""
    out = out_dir or work_dir(spark, "calibration")
    labelled = outcomes.label_scores(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "followups"))
    columns = ["model_name", "risk_score", "n_rows", "n_positive", "calibrated_risk"]
    fitted = calibration_map(labelled).select(*columns)
    fitted.write.mode("overwrite").partitionBy("model_name").parquet(f"{out}/calibration")
    return spark.read.schema(fitted.schema).parquet(f"{out}/calibration").select(*columns)


def known_points(score_log: DataFrame, followups: DataFrame, months: DataFrame) -> DataFrame:
    """Positives and negatives per model, month and score, as known when the month began.

    `months` lists the model_name and month pairs that are wanted. A score counts from the
    month after it was made, with the outcome that was then the latest. Scores are counted
    per span of months in which their label stayed the same before the spans are unrolled.
    """
    scores = score_log.where(valid_score("risk_score")).select(
        "request_id", "model_name", F.col("risk_score").alias("score"),
        F.add_months(F.trunc("scored_at", "month"), 1).alias("scored_before"),
    )
    known = scores.join(outcomes.outcome_history(followups), "request_id").select(
        "model_name", "score", F.greatest("known_from", "scored_before").alias("since"), "known_until", "outcome"
    )
    spans = known.where("known_until is null or since < known_until").groupBy(
        "model_name", "score", "since", "known_until"
    ).agg(F.count_if(F.col("outcome") == 1).alias("pos"), F.count_if(F.col("outcome") == 0).alias("neg"))
    wanted = months.groupBy("model_name").agg(F.collect_set("month").alias("months"))
    within = lambda m: (m >= F.col("since")) & (F.col("known_until").isNull() | (m < F.col("known_until")))
    unrolled = spans.join(wanted, "model_name").withColumn("month", F.explode(F.filter("months", within)))
    return unrolled.groupBy("model_name", "month", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def threshold_backtest(spark: SparkSession, data_dir: str, floor: float = FLOOR) -> DataFrame:
    """Each month's precision and recall with a threshold chosen anew from what was known when it began.

    The frozen threshold's precision and recall on the same rows stand beside them. A model
    of whose scores no outcome was known yet has no threshold for that month.
    """
    score_log, followups = read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "followups")
    keys = ["model_name", "month"]
    tested = outcomes.label_scores(score_log, followups, keep=["scored_at"])
    tested = materialize(
        tested.groupBy("model_name", F.trunc("scored_at", "month").alias("month"), "risk_score", "threshold_used").agg(
            F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
        )
    )
    points = known_points(score_log, followups, tested.select(*keys).distinct())
    summary = curves.curve_summary(curves.curve_of_points(points, keys), keys, [floor])
    chosen = summary.select(*keys, F.col("n_rows").alias("n_known"), F.col("floor_0.threshold").alias("threshold"))
    flagged, frozen = F.col("risk_score") >= F.col("threshold"), F.col("risk_score") >= F.col("threshold_used")
    counted = tested.join(chosen, keys, "left").groupBy(*keys).agg(
        F.coalesce(F.max("n_known"), F.lit(0)).alias("n_known"),
        F.max("threshold").alias("threshold"),
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"),
        F.sum("pos").alias("n_positive"),
        *[F.coalesce(F.sum(F.when(hit, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
          for name, hit in (("new", flagged), ("old", frozen)) for c in ("pos", "neg")],
    )
    has = F.col("threshold").isNotNull()
    return counted.select(
        *keys, "n_known", "threshold", "n_rows", "n_positive",
        F.when(has, _share(F.col("new_pos"), F.col("new_pos") + F.col("new_neg"))).alias("precision"),
        F.when(has, _share(F.col("new_pos"), F.col("n_positive"))).alias("recall"),
        _share(F.col("old_pos"), F.col("old_pos") + F.col("old_neg")).alias("frozen_precision"),
        _share(F.col("old_pos"), F.col("n_positive")).alias("frozen_recall"),
    )


def shared_requests(labelled: DataFrame) -> DataFrame:
    """One row per request and pair of models that both scored it: label and each model's score and threshold.

    A model's newest score of a request counts. All scores of a request are gathered in one
    row first, so the score log is not joined with itself; a request has few models.
    """
    newest = labelled.groupBy("request_id", "model_name").agg(
        F.max(F.struct("scored_at", "score_id", "risk_score", "threshold_used", "label")).alias("s")
    )
    one = F.struct("model_name", F.col("s.risk_score").alias("score"), F.col("s.threshold_used").alias("threshold"))
    rows = newest.groupBy("request_id").agg(F.max("s.label").alias("label"), F.sort_array(F.collect_list(one)).alias("m"))
    pairs = F.flatten(
        F.transform("m", lambda a: F.transform(
            F.filter("m", lambda b: b["model_name"] > a["model_name"]), lambda b: F.struct(a.alias("a"), b.alias("b"))
        ))
    )
    return rows.where(F.size("m") > 1).select("label", F.explode(pairs).alias("p")).select("label", "p.a", "p.b")


def compare_deployed_models(spark: SparkSession, data_dir: str, floor: float = FLOOR) -> DataFrame:
    """Deployed models in pairs, judged on the requests that both have scored."""
    labelled = outcomes.label_scores(
        read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "followups"), keep=["scored_at"]
    )
    shared = shared_requests(labelled)
    flags = {s: F.col(f"{s}.score") >= F.col(f"{s}.threshold") for s in "ab"}
    keys = ["model_a", "model_b"]
    ill = F.col("label") == 1
    shared = materialize(shared.select(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b"), "label",
        *[F.col(f"{s}.score").alias(f"score_{s}") for s in "ab"], *[flags[s].alias(f"flag_{s}") for s in "ab"],
    ))
    flag = {s: F.col(f"flag_{s}") for s in "ab"}
    counts = shared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(ill).alias("n_positive"),
        *[F.count_if(flag[s]).alias(f"flagged_{s}") for s in "ab"],
        *[F.count_if(flag[s] & ill).alias(f"caught_{s}") for s in "ab"],
        *[F.count_if(flag[s] & ~flag[t] & ill).alias(f"caught_only_{s}") for s, t in ("ab", "ba")],
        *[F.count_if(flag[s] & ~flag[t] & ~ill).alias(f"false_alarm_only_{s}") for s, t in ("ab", "ba")],
    )
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("risk_score")) for s in "ab"]))
    each = shared.select(*keys, "label", sides.alias("s")).select(*keys, "label", "s.*")
    curve = curves.count_curve(each, [*keys, "side"])
    floors = curves.threshold_at_precision(curve, [*keys, "side"], floor).groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == s, F.col("recall"))).alias(f"recall_at_precision_40_{s}") for s in "ab"]
    )

    def side(s: str) -> list[Column]:
        return [
            _share(F.col(f"caught_{s}"), F.col(f"flagged_{s}")).alias(f"precision_{s}"),
            _share(F.col(f"caught_{s}"), F.col("n_positive")).alias(f"recall_{s}"),
            F.col(f"recall_at_precision_40_{s}"), F.col(f"caught_only_{s}"), F.col(f"false_alarm_only_{s}"),
        ]

    return counts.join(floors, keys).select(*keys, "n_requests", "n_positive", *side("a"), *side("b"))


# The fit at a score is the highest, over all lower starts, of the lowest mean from there to any higher end.
CALIBRATE_SCORES_SQL = LABELLED_SCORES_SQL + """
, points AS (
  SELECT model_name, risk_score, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_positive
  FROM labelled GROUP BY model_name, risk_score
), sums AS (
  SELECT *, row_number() OVER w AS i, sum(n_rows) OVER w AS n, sum(n_positive) OVER w AS p
  FROM points WINDOW w AS (PARTITION BY model_name ORDER BY risk_score)
), means AS (
  SELECT a.model_name, a.i AS start, b.i AS stop,
         (b.p - a.p + a.n_positive)::DOUBLE / (b.n - a.n + a.n_rows)::DOUBLE AS mean
  FROM sums a JOIN sums b ON a.model_name = b.model_name AND a.i <= b.i
), lowest AS (
  SELECT model_name, start, stop, min(mean) OVER (PARTITION BY model_name, start ORDER BY stop DESC) AS low FROM means
)
SELECT s.model_name, s.risk_score, s.n_rows, s.n_positive, max(l.low) AS calibrated_risk
FROM sums s JOIN lowest l ON l.model_name = s.model_name AND l.stop = s.i
GROUP BY ALL
"""

THRESHOLD_BACKTEST_SQL = LABELLED_SCORES_SQL + """
, tested AS (
  SELECT l.*, date_trunc('month', s.scored_at)::DATE AS month FROM labelled l JOIN score_log s USING (score_id)
), months AS (SELECT DISTINCT model_name, month FROM tested
), earlier AS (
  SELECT m.model_name, m.month, s.score_id, s.risk_score, f.outcome, f.observed_at,
         max(f.observed_at) OVER (PARTITION BY m.month, s.score_id) AS last_at
  FROM months m
  JOIN score_log s ON s.model_name = m.model_name AND s.scored_at < m.month
  JOIN followups f ON f.request_id = s.request_id AND f.observed_at < m.month
  WHERE f.outcome IS NOT NULL AND s.risk_score IS NOT NULL AND NOT isnan(s.risk_score)
), known AS (
  SELECT model_name, month, score_id, risk_score AS score, max(outcome) AS label
  FROM earlier WHERE observed_at = last_at GROUP BY ALL
), points AS (
  SELECT model_name, month, score, sum(label) AS pos, count(*) AS n FROM known GROUP BY ALL
), curve AS (
  SELECT *, sum(pos) OVER w / sum(n) OVER w AS precision
  FROM points WINDOW w AS (PARTITION BY model_name, month ORDER BY score DESC)
), chosen AS (
  SELECT model_name, month, sum(n) AS n_known, coalesce(min(score) FILTER (WHERE precision >= 0.40), 1.0) AS threshold
  FROM curve GROUP BY ALL
), counted AS (
  SELECT t.model_name, t.month, coalesce(max(n_known), 0) AS n_known, max(threshold) AS threshold, count(*) AS n_rows,
         sum(label) AS p, count(*) FILTER (WHERE risk_score >= threshold) AS f,
         count(*) FILTER (WHERE risk_score >= threshold AND label = 1) AS tp,
         count(*) FILTER (WHERE risk_score >= threshold_used) AS ff,
         count(*) FILTER (WHERE risk_score >= threshold_used AND label = 1) AS ftp
  FROM tested t LEFT JOIN chosen c ON c.model_name = t.model_name AND c.month = t.month GROUP BY ALL
)
SELECT model_name, month, n_known::BIGINT AS n_known, threshold::DOUBLE AS threshold, n_rows, p::BIGINT AS n_positive,
       CASE WHEN threshold IS NOT NULL THEN coalesce(tp / nullif(f, 0), 0.0) END::DOUBLE AS precision,
       CASE WHEN threshold IS NOT NULL THEN coalesce(tp / nullif(p, 0), 0.0) END::DOUBLE AS recall,
       coalesce(ftp / nullif(ff, 0), 0.0)::DOUBLE AS frozen_precision,
       coalesce(ftp / nullif(p, 0), 0.0)::DOUBLE AS frozen_recall
FROM counted
"""

COMPARE_DEPLOYED_MODELS_SQL = LABELLED_SCORES_SQL + """
, newest AS (
  SELECT l.*, l.risk_score >= l.threshold_used AS flag FROM labelled l JOIN score_log s USING (score_id)
  QUALIFY row_number() OVER (PARTITION BY l.request_id, l.model_name ORDER BY s.scored_at DESC, l.score_id DESC) = 1
), shared AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.label,
         a.risk_score AS score_a, b.risk_score AS score_b, a.flag AS flag_a, b.flag AS flag_b
  FROM newest a JOIN newest b ON a.request_id = b.request_id AND a.model_name < b.model_name
), points AS (
  SELECT model_a, model_b, side, score, sum(label) AS pos, count(*) AS n
  FROM (SELECT model_a, model_b, label, 'a' AS side, score_a AS score FROM shared
        UNION ALL SELECT model_a, model_b, label, 'b', score_b FROM shared)
  GROUP BY ALL
), curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(n) OVER w AS flagged, sum(pos) OVER (PARTITION BY model_a, model_b, side) AS p
  FROM points WINDOW w AS (PARTITION BY model_a, model_b, side ORDER BY score DESC)
), floors AS (
  SELECT model_a, model_b, side,
         coalesce(max(CASE WHEN p = 0 THEN 1.0 ELSE tp / p END) FILTER (WHERE tp / flagged >= 0.40), 0.0) AS recall
  FROM curve GROUP BY ALL
), counted AS (
  SELECT model_a, model_b, count(*) AS n, sum(label) AS p,
         count(*) FILTER (WHERE flag_a) AS fa, count(*) FILTER (WHERE flag_b) AS fb,
         count(*) FILTER (WHERE flag_a AND label = 1) AS ta, count(*) FILTER (WHERE flag_b AND label = 1) AS tb,
         count(*) FILTER (WHERE flag_a AND NOT flag_b AND label = 1) AS ca,
         count(*) FILTER (WHERE flag_b AND NOT flag_a AND label = 1) AS cb,
         count(*) FILTER (WHERE flag_a AND NOT flag_b AND label = 0) AS na,
         count(*) FILTER (WHERE flag_b AND NOT flag_a AND label = 0) AS nb
  FROM shared GROUP BY ALL
)
SELECT c.model_a, c.model_b, c.n, c.p::BIGINT,
       coalesce(ta / nullif(fa, 0), 0.0)::DOUBLE, coalesce(ta / nullif(c.p, 0), 0.0)::DOUBLE, a.recall::DOUBLE, ca, na,
       coalesce(tb / nullif(fb, 0), 0.0)::DOUBLE, coalesce(tb / nullif(c.p, 0), 0.0)::DOUBLE, b.recall::DOUBLE, cb, nb
FROM counted c
JOIN floors a ON a.model_a = c.model_a AND a.model_b = c.model_b AND a.side = 'a'
JOIN floors b ON b.model_a = c.model_a AND b.model_b = c.model_b AND b.side = 'b'
"""
