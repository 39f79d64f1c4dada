"""Evaluation of deployed models from their logged scores and observed outcomes.

Each job reads `score_log` and `followups` from a data folder, labels every
logged score with its request's current outcome, and evaluates per model (or
per model and threshold, or per model and site). The SQL constants state the
same results in plain SQL; tests run them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen.functions import decisions
from riskscreen.operators import curves, outcomes
from riskscreen.sources.tables import read_table

MODEL = ["model_name"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.label_scores(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "followups"))


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current outcome per request, corrections resolved."""
    return outcomes.latest_outcomes(read_table(spark, data_dir, "followups"))


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores labelled by their request's current outcome."""
    return _labelled(spark, data_dir)


def threshold_at_precision(spark: SparkSession, data_dir: str, floor: float = 0.40) -> DataFrame:
    """Per model: the lowest threshold meeting the precision floor, with its recall and precision."""
    curve = curves.count_curve(_labelled(spark, data_dir), MODEL)
    return curves.threshold_at_precision(curve, MODEL, floor)


def precision_floor_table(
    spark: SparkSession, data_dir: str, floors: Sequence[float] = (0.30, 0.40, 0.50)
) -> DataFrame:
    """Per model and floor: threshold, precision, recall and share flagged."""
    curve = curves.count_curve(_labelled(spark, data_dir), MODEL)
    return curves.precision_floor_table(curve, MODEL, floors)


def confusion_at_floor(spark: SparkSession, data_dir: str, floors: Sequence[float] = (0.30, 0.40)) -> DataFrame:
    """Per model and floor: confusion counts at the floor's chosen threshold."""
    curve = curves.count_curve(_labelled(spark, data_dir), MODEL)
    return curves.confusion_at_floor(curve, MODEL, floors)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: precision and recall at every distinct score, plus the end point."""
    return curves.pr_curve(curves.count_curve(_labelled(spark, data_dir), MODEL), MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: precision, recall and flagged share against every distinct threshold."""
    return curves.curve_points(curves.count_curve(_labelled(spark, data_dir), MODEL), MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: ROC points from the origin without collinear points."""
    curve = curves.count_curve(_labelled(spark, data_dir), MODEL, with_next=True)
    return curves.roc_curve(curve, MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: area under the ROC curve, ties counting half."""
    summary = curves.curve_summary(curves.count_curve(_labelled(spark, data_dir), MODEL), MODEL)
    return summary.select("model_name", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: step-wise area under the precision-recall curve."""
    summary = curves.curve_summary(curves.count_curve(_labelled(spark, data_dir), MODEL), MODEL)
    return summary.select("model_name", "average_precision")


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Per model: ROC AUC from a fixed number of score bins."""
    return curves.roc_auc_binned(_labelled(spark, data_dir), MODEL, bins)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: the four confusion cells at the default decision."""
    return curves.confusion_matrix(_labelled(spark, data_dir), MODEL)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy, precision, recall and F1 at the default decision."""
    return curves.classification_metrics(_labelled(spark, data_dir), MODEL)


def fixed_threshold_eval(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Per model and frozen threshold (or one given threshold): flagged share, counts and rates."""
    labelled = _labelled(spark, data_dir)
    if threshold is not None:
        labelled = labelled.withColumn("threshold_used", F.lit(float(threshold)))
    return curves.fixed_threshold_eval(labelled, ["model_name", "threshold_used"], F.col("threshold_used"))


def metrics_report(spark: SparkSession, data_dir: str, floors: Sequence[float] = (0.30, 0.40)) -> DataFrame:
    """Per model: one wide row of default-decision rates, areas and per-floor operating points."""
    return curves.metrics_report(_labelled(spark, data_dir), MODEL, floors)


def monitor_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and threshold: ranking quality, the frozen decision and the 0.40 operating point."""
    keys = ["model_name", "threshold_used"]
    labelled = _labelled(spark, data_dir)
    summary = curves.curve_summary(curves.count_curve(labelled, keys), keys, [0.40])
    at_threshold = curves.fixed_threshold_eval(labelled, keys, F.col("threshold_used"))
    return summary.join(at_threshold, keys).select(
        *keys,
        "n_rows",
        "n_positive",
        "roc_auc",
        "average_precision",
        "flagged_share",
        F.col("precision").alias("precision_at_threshold"),
        F.col("recall").alias("recall_at_threshold"),
        F.col("floor_0.threshold").alias("threshold_at_precision_40"),
        F.col("floor_0.recall").alias("recall_at_precision_40"),
        F.col("floor_0.precision").alias("precision_at_precision_40"),
    )


def evaluate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and submitting site: rows, positives, areas and recall at the frozen threshold.

    Sites come from the request feed; the hot site is spread over buckets like any
    large group, and every aggregate is partial on the map side.
    """
    keys = ["model_name", "site_code"]
    sites = outcomes.request_sites(read_table(spark, data_dir, "screening_requests"))
    labelled = _labelled(spark, data_dir).join(sites, "request_id")
    summary = curves.curve_summary(curves.count_curve(labelled, keys), keys)
    positives = F.col("label") == 1
    recall = labelled.groupBy(*keys).agg(
        (
            F.count_if(positives & (F.col("risk_score") >= F.col("threshold_used"))).cast("double")
            / F.nullif(F.count_if(positives), F.lit(0)).cast("double")
        ).alias("recall_at_threshold")
    )
    return summary.join(recall, keys).select(
        *keys, "n_rows", "n_positive", "roc_auc", "average_precision", "recall_at_threshold"
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged score's 0/1 decision at its frozen threshold, inclusive."""
    log = read_table(spark, data_dir, "score_log")
    return log.select(
        "score_id",
        "risk_score",
        "threshold_used",
        decisions.apply_threshold("risk_score", "threshold_used").alias("decision"),
    )


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged score's display band, state, explanation and percentage."""
    log = read_table(spark, data_dir, "score_log")
    band = decisions.risk_band("risk_score", "threshold_used")
    return log.select("score_id", *[c.alias(n) for n, c in band.items()])


def score_bin(score: Column, bins: int) -> Column:
    """Fixed-width bin of a score in [0, 1]: 0 .. bins - 1, the top edge in the last bin."""
    return F.least(F.greatest(F.floor(score * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per model and fixed-width score bin: rows, mean score and observed positive rate.

    A calibrated model's observed rate tracks its mean score in every bin. One
    grouped aggregate, partial on the map side, over the labelled scores.
    """
    labelled = _labelled(spark, data_dir)
    b = score_bin(F.col("risk_score"), bins)
    agg = labelled.groupBy("model_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("risk_score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )
    return agg.select(
        "model_name", "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "n_rows", "mean_score", "observed_rate",
    )


def outcome_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how many days pass from a request's receipt to its first observed outcome.

    Each request counts once, as first delivered. A lag is in whole 24-hour days, rounded
    down. Beside the requests with exactly that lag, arrived_share and labelled_share give
    those with at most that lag among the site's requests with an outcome, and among all
    its requests. It shows how long to wait before most labels of a period have arrived.
    """
    requests = outcomes.dedupe_requests(read_table(spark, data_dir, "screening_requests"))
    reports = read_table(spark, data_dir, "followups").where("outcome is not null")
    first = reports.groupBy("request_id").agg(F.min("observed_at").alias("first_at"))
    micros = F.unix_micros("first_at") - F.unix_micros("received_at")
    lagged = requests.select("request_id", "site_code", "received_at").join(first, "request_id", "left")
    lags = lagged.groupBy("site_code", F.floor(micros / 86_400_000_000).cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_outcomes")
    )
    # one row per site and day from here on
    site = Window.partitionBy("site_code")
    has = F.col("lag_days").isNotNull()
    upto = F.sum(F.when(has, F.col("n_outcomes"))).over(site.orderBy(F.col("lag_days").asc_nulls_last()))
    counted = lags.withColumns({
        "_upto": upto,
        "_known": F.sum(F.when(has, F.col("n_outcomes"))).over(site),
        "_all": F.sum("n_outcomes").over(site),
    })
    return counted.where(has).select(
        "site_code", "lag_days", "n_outcomes",
        (F.col("_upto") / F.col("_known")).alias("arrived_share"),
        (F.col("_upto") / F.col("_all")).alias("labelled_share"),
    )


OUTCOME_LAG_SQL = """
WITH req AS (
  SELECT request_id, any_value(site_code) AS site_code, min(received_at) AS received_at
  FROM (SELECT *, rank() OVER (PARTITION BY request_id ORDER BY received_at) AS r FROM screening_requests)
  WHERE r = 1 GROUP BY request_id
), lag AS (
  SELECT site_code, floor((epoch_us(f.at) - epoch_us(received_at)) / 86400000000)::INT AS lag_days
  FROM req LEFT JOIN (SELECT request_id, min(observed_at) AS at FROM followups WHERE outcome IS NOT NULL GROUP BY 1) f
  USING (request_id)
), days AS (SELECT site_code, lag_days, count(*) AS n FROM lag WHERE lag_days IS NOT NULL GROUP BY ALL),
totals AS (SELECT site_code, count(*) AS n_all, count(lag_days) AS n_known FROM lag GROUP BY 1)
SELECT d.site_code, d.lag_days, d.n AS n_outcomes,
  (sum(d.n) OVER (PARTITION BY d.site_code ORDER BY d.lag_days) / n_known)::DOUBLE AS arrived_share,
  (sum(d.n) OVER (PARTITION BY d.site_code ORDER BY d.lag_days) / n_all)::DOUBLE AS labelled_share
FROM days d JOIN totals USING (site_code)
"""


def score_drift(spark: SparkSession, data_dir: str, period: str = "month", bins: int = 10,
                floor: float = 1e-4) -> DataFrame:
    """Per model and period of scored_at: population stability of its scores against its first period.

    Scores are counted in fixed-width bins per (model, period) by one grouped
    aggregate with a counter per bin; each period's bin shares p are compared
    with the first period's shares q as PSI = sum((p - q) * ln(p / q)), shares
    floored at `floor` so an empty bin stays finite. Values above about 0.25 are
    usually read as a shifted request mix. Outcomes are not needed, so drift
    shows before labels arrive.
    """
    log = read_table(spark, data_dir, "score_log").where(decisions.valid_score("risk_score"))
    b = score_bin(F.col("risk_score"), bins)
    counts = log.groupBy("model_name", F.date_trunc(period, "scored_at").alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array(*[F.count_if(b == i) for i in range(bins)]).alias("_counts")
    )
    shares = counts.select(
        "model_name", "period", "n_rows",
        F.transform("_counts", lambda c: F.greatest(c / F.col("n_rows"), F.lit(floor))).alias("_shares"),
    )
    first = shares.groupBy("model_name").agg(F.min_by(F.struct("period", "_shares"), "period").alias("_first"))
    joined = shares.join(first, "model_name")
    psi = F.aggregate(
        F.zip_with("_shares", "_first._shares", lambda p, q: (p - q) * F.log(p / q)), F.lit(0.0), lambda a, v: a + v
    )
    return joined.select(
        "model_name", "period", F.col("_first.period").alias("baseline_period"), "n_rows", psi.alias("psi")
    )


# Labelled scores in SQL: the latest non-null report per request, 1 winning ties.
LABELLED_SCORES_SQL = """
WITH reports AS (
  SELECT request_id, outcome, observed_at,
         max(observed_at) OVER (PARTITION BY request_id) AS latest_at,
         count(*) OVER (PARTITION BY request_id) AS n_reports
  FROM followups WHERE outcome IS NOT NULL
), latest AS (
  SELECT request_id, CAST(max(outcome) AS INTEGER) AS outcome, max(observed_at) AS observed_at,
         CAST(max(n_reports) AS BIGINT) AS n_reports
  FROM reports WHERE observed_at = latest_at GROUP BY request_id
), labelled AS (
  SELECT s.score_id, s.request_id, s.model_name, s.threshold_used, s.risk_score, l.outcome AS label
  FROM score_log s JOIN latest l USING (request_id)
  WHERE s.risk_score IS NOT NULL AND NOT isnan(s.risk_score)
)
"""

LATEST_OUTCOMES_SQL = LABELLED_SCORES_SQL + "SELECT request_id, outcome, observed_at, n_reports FROM latest"

LABEL_SCORES_SQL = LABELLED_SCORES_SQL + "SELECT * FROM labelled"

# The count curve per group: counts per distinct score and running sums from the top.
CURVE_SQL = LABELLED_SCORES_SQL + """
, points AS (
  SELECT model_name, risk_score AS score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM labelled GROUP BY model_name, risk_score
), curve AS (
  SELECT model_name, score, pos, neg,
         sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY model_name) AS P,
         sum(neg) OVER (PARTITION BY model_name) AS N
  FROM points
)
"""

THRESHOLD_AT_PRECISION_SQL = CURVE_SQL + """
, best AS (
  SELECT model_name, min(score) FILTER (WHERE tp / (tp + fp) >= 0.40) AS t FROM curve GROUP BY model_name
)
SELECT b.model_name, 0.40::DOUBLE AS precision_floor,
       coalesce(b.t, 1.0)::DOUBLE AS threshold,
       CASE WHEN b.t IS NULL THEN 0.0 WHEN c.P = 0 THEN 1.0 ELSE c.tp / c.P END::DOUBLE AS recall,
       CASE WHEN b.t IS NULL THEN 1.0 ELSE c.tp / (c.tp + c.fp) END::DOUBLE AS precision
FROM best b LEFT JOIN curve c ON c.model_name = b.model_name AND c.score = b.t
"""

PR_CURVE_SQL = CURVE_SQL + """
SELECT model_name, score AS threshold, (tp / (tp + fp))::DOUBLE AS precision,
       (CASE WHEN P = 0 THEN 1.0 ELSE tp / P END)::DOUBLE AS recall FROM curve
UNION ALL
SELECT DISTINCT model_name, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM curve
"""

THRESHOLD_SWEEP_SQL = CURVE_SQL + """
SELECT model_name, score AS threshold, (tp / (tp + fp))::DOUBLE AS precision,
       (CASE WHEN P = 0 THEN 1.0 ELSE tp / P END)::DOUBLE AS recall,
       ((tp + fp) / (P + N))::DOUBLE AS flagged_share
FROM curve
"""

ROC_AUC_SQL = CURVE_SQL + """
SELECT model_name,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg::DOUBLE * (2.0 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
FROM curve GROUP BY model_name
"""

AVERAGE_PRECISION_SQL = CURVE_SQL + """
SELECT model_name,
       CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE * tp / (tp + fp)) / max(P) ELSE 0.0 END AS average_precision
FROM curve GROUP BY model_name
"""

ROC_CURVE_SQL = CURVE_SQL + """
, marked AS (
  SELECT *, lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg
  FROM curve WINDOW w AS (PARTITION BY model_name ORDER BY score DESC)
), kept AS (
  SELECT * FROM marked
  WHERE next_pos IS NULL OR (tp = pos AND fp = neg) OR pos <> next_pos OR neg <> next_neg
)
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold,
       CASE WHEN N > 0 THEN fp / N END::DOUBLE AS fpr, CASE WHEN P > 0 THEN tp / P END::DOUBLE AS tpr
FROM kept
UNION ALL
SELECT DISTINCT model_name, 0, NULL::DOUBLE, CASE WHEN N > 0 THEN 0.0 END::DOUBLE, CASE WHEN P > 0 THEN 0.0 END::DOUBLE
FROM curve
"""

CONFUSION_MATRIX_SQL = LABELLED_SCORES_SQL + """
, cells AS (SELECT DISTINCT model_name, a.actual, p.predicted
            FROM labelled, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.model_name, c.actual, c.predicted,
       CAST(count(l.score_id) AS BIGINT) AS n
FROM cells c LEFT JOIN labelled l
  ON l.model_name = c.model_name AND l.label = c.actual
 AND (CASE WHEN l.risk_score > 0.5 THEN 1 ELSE 0 END) = c.predicted
GROUP BY ALL
"""

CLASSIFICATION_METRICS_SQL = LABELLED_SCORES_SQL + """
, c AS (
  SELECT model_name, count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE risk_score > 0.5 AND label = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE risk_score > 0.5 AND label = 0)::DOUBLE AS fp,
         count(*) FILTER (WHERE risk_score <= 0.5 AND label = 1)::DOUBLE AS fn,
         count(*) FILTER (WHERE risk_score <= 0.5 AND label = 0)::DOUBLE AS tn
  FROM labelled GROUP BY model_name
), r AS (
  SELECT model_name, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT model_name, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

FIXED_THRESHOLD_EVAL_SQL = LABELLED_SCORES_SQL + """
, c AS (
  SELECT model_name, threshold_used, count(*) AS n,
         count(*) FILTER (WHERE risk_score >= threshold_used AND label = 1) AS tp,
         count(*) FILTER (WHERE risk_score >= threshold_used AND label = 0) AS fp,
         count(*) FILTER (WHERE risk_score < threshold_used AND label = 1) AS fn,
         count(*) FILTER (WHERE risk_score < threshold_used AND label = 0) AS tn
  FROM labelled GROUP BY model_name, threshold_used
), r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT model_name, threshold_used, ((tp + fp) / n)::DOUBLE AS flagged_share,
       tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       ((tp + tn) / n)::DOUBLE AS accuracy, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
       (CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END)::DOUBLE AS f1
FROM r
"""

APPLY_THRESHOLD_SQL = """
SELECT score_id, risk_score, threshold_used,
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN NULL
            WHEN risk_score >= threshold_used THEN 1 ELSE 0 END::INTEGER AS decision
FROM score_log
"""


def operating_points_sql(floors: Sequence[float]) -> str:
    """Per model and floor: the floor's threshold (1.0 when none qualifies) and the counts at it."""
    values = ", ".join(f"({float(f)!r}::DOUBLE)" for f in floors)
    return CURVE_SQL + f"""
, floors(precision_floor) AS (VALUES {values})
, best AS (
  SELECT c.model_name, f.precision_floor,
         min(c.score) FILTER (WHERE c.tp / (c.tp + c.fp) >= f.precision_floor) AS t
  FROM curve c, floors f GROUP BY c.model_name, f.precision_floor
), counted AS (
  SELECT b.model_name, b.precision_floor, coalesce(b.t, 1.0)::DOUBLE AS threshold, b.t IS NULL AS fallback,
         count(*) FILTER (WHERE l.risk_score >= coalesce(b.t, 1.0) AND l.label = 1) AS tp,
         count(*) FILTER (WHERE l.risk_score >= coalesce(b.t, 1.0) AND l.label = 0) AS fp,
         count(*) FILTER (WHERE l.label = 1) AS P,
         count(*) FILTER (WHERE l.label = 0) AS N
  FROM best b JOIN labelled l USING (model_name)
  GROUP BY b.model_name, b.precision_floor, b.t
), operating AS (
  SELECT model_name, precision_floor, threshold, tp, fp, P, N,
         (CASE WHEN fallback THEN 1.0 ELSE tp / (tp + fp) END)::DOUBLE AS precision,
         (CASE WHEN fallback THEN 0.0 WHEN P = 0 THEN 1.0 ELSE tp / P END)::DOUBLE AS recall,
         ((tp + fp) / (P + N))::DOUBLE AS predicted_positive_rate
  FROM counted
)
"""


PRECISION_FLOOR_TABLE_SQL = operating_points_sql((0.30, 0.40, 0.50)) + """
SELECT model_name, precision_floor, threshold, precision, recall, predicted_positive_rate FROM operating
"""

CONFUSION_AT_FLOOR_SQL = operating_points_sql((0.30, 0.40)) + """
SELECT model_name, precision_floor, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       (P - tp)::BIGINT AS fn, (N - fp)::BIGINT AS tn
FROM operating
"""

METRICS_REPORT_SQL = operating_points_sql((0.30, 0.40)) + """
, cls AS (
  SELECT model_name, count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE risk_score > 0.5 AND label = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE risk_score > 0.5 AND label = 0)::DOUBLE AS fp,
         count(*) FILTER (WHERE risk_score <= 0.5 AND label = 1)::DOUBLE AS fn,
         count(*) FILTER (WHERE risk_score <= 0.5 AND label = 0)::DOUBLE AS tn
  FROM labelled GROUP BY model_name
), rates AS (
  SELECT model_name, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM cls
), areas AS (
  SELECT model_name,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN sum(neg::DOUBLE * (2.0 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE * tp / (tp + fp)) / max(P) ELSE 0.0 END AS pr_auc
  FROM curve GROUP BY model_name
)
SELECT r.model_name, r.accuracy, r.precision, r.recall,
       CASE WHEN r.precision + r.recall = 0 THEN 0.0
            ELSE 2 * r.precision * r.recall / (r.precision + r.recall) END AS f1,
       a.roc_auc, a.pr_auc,
       f30.recall AS recall_at_precision_30, f30.threshold AS threshold_at_precision_30,
       f30.precision AS precision_at_precision_30, f30.predicted_positive_rate AS pred_pos_rate_at_precision_30,
       f40.recall AS recall_at_precision_40, f40.threshold AS threshold_at_precision_40,
       f40.precision AS precision_at_precision_40, f40.predicted_positive_rate AS pred_pos_rate_at_precision_40
FROM rates r JOIN areas a USING (model_name)
JOIN operating f30 ON f30.model_name = r.model_name AND f30.precision_floor = 0.30::DOUBLE
JOIN operating f40 ON f40.model_name = r.model_name AND f40.precision_floor = 0.40::DOUBLE
"""


def grouped_curve_sql(keys: Sequence[str]) -> str:
    """CTEs over a `src` view of labelled scores: the count curve and areas per group of `keys`."""
    k = ", ".join(keys)
    return f"""
, gpoints AS (
  SELECT {k}, risk_score AS score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM src GROUP BY {k}, risk_score
), gcurve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY {k}) AS P, sum(neg) OVER (PARTITION BY {k}) AS N
  FROM gpoints WINDOW w AS (PARTITION BY {k} ORDER BY score DESC)
), areas AS (
  SELECT {k}, (max(P) + max(N))::BIGINT AS n_rows, max(P)::BIGINT AS n_positive,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN sum(neg::DOUBLE * (2.0 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(pos::DOUBLE * tp / (tp + fp)) / max(P) ELSE 0.0 END AS average_precision
  FROM gcurve GROUP BY {k}
)
"""


EVALUATE_BY_SITE_SQL = LABELLED_SCORES_SQL + """
, sites AS (SELECT request_id, min(site_code) AS site_code FROM screening_requests GROUP BY request_id)
, src AS (SELECT l.*, s.site_code FROM labelled l JOIN sites s USING (request_id))
""" + grouped_curve_sql(["model_name", "site_code"]) + """
, rec AS (
  SELECT model_name, site_code,
         (count(*) FILTER (WHERE label = 1 AND risk_score >= threshold_used))::DOUBLE
           / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall_at_threshold
  FROM src GROUP BY model_name, site_code
)
SELECT a.model_name, a.site_code, a.n_rows, a.n_positive, a.roc_auc, a.average_precision, r.recall_at_threshold
FROM areas a JOIN rec r USING (model_name, site_code)
"""

MONITOR_DEPLOYED_MODELS_SQL = LABELLED_SCORES_SQL + """
, src AS (SELECT * FROM labelled)
""" + grouped_curve_sql(["model_name", "threshold_used"]) + """
, best AS (
  SELECT model_name, threshold_used, min(score) FILTER (WHERE tp / (tp + fp) >= 0.40) AS t
  FROM gcurve GROUP BY model_name, threshold_used
), op AS (
  SELECT b.model_name, b.threshold_used, coalesce(b.t, 1.0)::DOUBLE AS threshold_at_precision_40,
         (CASE WHEN b.t IS NULL THEN 0.0 WHEN c.P = 0 THEN 1.0 ELSE c.tp / c.P END)::DOUBLE AS recall_at_precision_40,
         (CASE WHEN b.t IS NULL THEN 1.0 ELSE c.tp / (c.tp + c.fp) END)::DOUBLE AS precision_at_precision_40
  FROM best b LEFT JOIN gcurve c
    ON c.model_name = b.model_name AND c.threshold_used = b.threshold_used AND c.score = b.t
), fixed AS (
  SELECT model_name, threshold_used, count(*) AS n,
         count(*) FILTER (WHERE risk_score >= threshold_used AND label = 1) AS tp,
         count(*) FILTER (WHERE risk_score >= threshold_used AND label = 0) AS fp,
         count(*) FILTER (WHERE risk_score < threshold_used AND label = 1) AS fn
  FROM src GROUP BY model_name, threshold_used
)
SELECT a.model_name, a.threshold_used, a.n_rows, a.n_positive, a.roc_auc, a.average_precision,
       ((f.tp + f.fp) / f.n)::DOUBLE AS flagged_share,
       (CASE WHEN f.tp + f.fp = 0 THEN 0.0 ELSE f.tp / (f.tp + f.fp) END)::DOUBLE AS precision_at_threshold,
       (CASE WHEN f.tp + f.fn = 0 THEN 0.0 ELSE f.tp / (f.tp + f.fn) END)::DOUBLE AS recall_at_threshold,
       o.threshold_at_precision_40, o.recall_at_precision_40, o.precision_at_precision_40
FROM areas a JOIN fixed f USING (model_name, threshold_used) JOIN op o USING (model_name, threshold_used)
"""


CALIBRATION_TABLE_SQL = LABELLED_SCORES_SQL + """
SELECT model_name, b AS bin, b / 10.0 AS lower, (b + 1) / 10.0 AS upper, count(*) AS n_rows,
       avg(risk_score) AS mean_score, avg(label::DOUBLE) AS observed_rate
FROM (SELECT *, least(greatest(floor(risk_score * 10), 0), 9)::INTEGER AS b FROM labelled)
GROUP BY model_name, b
"""

SCORE_DRIFT_SQL = """
WITH s AS (
  SELECT model_name, date_trunc('month', scored_at) AS period,
         least(greatest(floor(risk_score * 10), 0), 9)::INTEGER AS b
  FROM score_log WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
), n AS (
  SELECT model_name, period, count(*) AS n_rows FROM s GROUP BY ALL
), bins AS (SELECT range AS b FROM range(10)
), grid AS (
  SELECT n.model_name, n.period, n.n_rows, bins.b,
         greatest((SELECT count(*) FROM s WHERE s.model_name = n.model_name AND s.period = n.period AND s.b = bins.b)
                  / n.n_rows, 1e-4) AS share
  FROM n, bins
), first AS (SELECT model_name, min(period) AS baseline_period FROM n GROUP BY model_name
)
SELECT g.model_name, g.period, f.baseline_period, g.n_rows,
       sum((g.share - q.share) * ln(g.share / q.share)) AS psi
FROM grid g JOIN first f USING (model_name)
JOIN grid q ON q.model_name = g.model_name AND q.period = f.baseline_period AND q.b = g.b
GROUP BY g.model_name, g.period, f.baseline_period, g.n_rows
"""
