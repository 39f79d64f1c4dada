"""Jobs for the people who act on risk scores: whom to follow up, whom a model misses, how early flags warn.

The SQL constants state the same results in plain SQL; tests run them in DuckDB against
the Spark jobs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.functions.decisions import valid_score
from riskscreen.operators import cleaning, outcomes
from riskscreen.plans.intake import TYPED_REQUESTS_SQL
from riskscreen.plans.monitoring import LABELLED_SCORES_SQL
from riskscreen.session import materialize
from riskscreen.sources.tables import read_table

TRAITS = tuple(sorted(("age", "sex", "diet", "country", *schema.REQUEST_BINARY)))
DAY = 86_400_000_000  # microseconds


def open_cases(score_log: DataFrame, requests: DataFrame, followups: DataFrame) -> DataFrame:
    """Patients whose newest score reaches its threshold while its request has no outcome.

    Requests that share a patient_ref belong to one patient; one without it is a patient of
    its own. previous_score is the same model's last earlier score of another request of the
    patient. The newest score is a partial maximum per patient, and earlier scores are
    reduced to one per request before they are joined, so a patient_ref that many requests
    share is never gathered in one task.
    """
    sent = outcomes.dedupe_requests(requests.select("request_id", "received_at", "site_code", "patient_ref"))
    alone = F.when(F.col("patient_ref").isNull(), F.col("request_id"))
    sent = sent.select("request_id", "site_code", F.struct("patient_ref", alone.alias("alone")).alias("patient"))
    scores = score_log.where(valid_score("risk_score")).join(sent, "request_id").groupBy("patient", "model_name", "request_id").agg(
        F.max(F.struct("scored_at", "score_id", "risk_score", "threshold_used", "site_code")).alias("s")
    )
    scores = materialize(scores)
    newest = scores.groupBy("patient").agg(
        F.max(F.struct("s.scored_at", "s.score_id", "request_id", "model_name", "s")).alias("new")
    )
    known = followups.where("outcome is not null").select("request_id")
    cases = newest.where("new.s.risk_score >= new.s.threshold_used").select(
        "patient", "new.model_name", "new.request_id", "new.s.*"
    ).join(known, "request_id", "left_anti")
    earlier = scores.select("patient", "model_name", F.col("request_id").alias("other"), F.col("s").alias("before"))
    before = cases.select("patient", "model_name", "request_id").join(earlier, ["patient", "model_name"]).where("other <> request_id")
    before = before.groupBy("request_id").agg(F.max(F.struct("before.scored_at", "before.score_id", "before.risk_score")).alias("last"))
    return cases.join(before, "request_id", "left").select(
        "site_code", "patient.patient_ref", "request_id", "score_id", "model_name", "risk_score", "threshold_used", "scored_at",
        F.col("last.risk_score").alias("previous_score"),
    )


def followup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patients whom each site should follow up: flagged by their newest score, outcome unknown."""
    return open_cases(*(read_table(spark, data_dir, t) for t in ("score_log", "screening_requests", "followups")))


def weak_groups(spark: SparkSession, data_dir: str, min_positive: int = 20, min_z: float = 2.0) -> DataFrame:
    """Patient groups, by one trait or two, whose at-risk members a deployed model misses more often than others.

    z compares a group's miss rate with that of the model's other at-risk patients
    (two-proportion test). Patients with the same traits are counted together first, and
    only these counts are unrolled into groups.
    """
    labelled = outcomes.label_scores(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "followups"))
    sent = outcomes.dedupe_requests(
        read_table(spark, data_dir, "screening_requests").select("request_id", "received_at", *schema.SCORING_INPUTS)
    )
    decade = F.when(F.col("age").between(1, 120), (F.floor(F.col("age") / 10) * 10).cast("string"))
    values = {c: F.col(c).cast("int").cast("string") for c in schema.REQUEST_BINARY} | {"age": decade}
    traits = [F.struct(F.lit(c).alias("input"), values.get(c, F.col(c)).alias("value")) for c in TRAITS]
    typed = cleaning.coerce_requests(sent, keep=["request_id"]).select("request_id", F.array(*traits).alias("traits"))
    missed = F.col("risk_score") < F.col("threshold_used")
    alike = labelled.where("label = 1").join(typed, "request_id").groupBy("model_name", "traits").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missed).alias("missed")
    )
    alike = materialize(alike)
    none = F.struct(F.lit(None).cast("string").alias("input"), F.lit(None).cast("string").alias("value"))
    at = [F.col("traits")[i] for i in range(len(TRAITS))]
    groups = [F.struct(a.alias("a"), none.alias("b")) for a in at]
    groups += [F.struct(a.alias("a"), b.alias("b")) for a, b in combinations(at, 2)]
    held = F.filter(F.array(*groups), lambda g: g["a"]["value"].isNotNull() & (g["b"]["input"].isNull() | g["b"]["value"].isNotNull()))
    sums = [F.sum("n").alias("n"), F.sum("missed").alias("missed")]
    counted = alike.select("model_name", "n", "missed", F.explode(held).alias("g")).groupBy("model_name", "g").agg(*sums)
    total = alike.groupBy("model_name").agg(F.sum("n").alias("all_n"), F.sum("missed").alias("all_missed"))
    rest, share = F.col("all_n") - F.col("n"), F.col("all_missed") / F.col("all_n")
    rated = counted.where(F.col("n") >= min_positive).join(total, "model_name").where("all_n > n and all_missed between 1 and all_n - 1")
    rated = rated.select(
        "model_name", F.col("g.a.input").alias("input_a"), F.col("g.a.value").alias("value_a"),
        F.col("g.b.input").alias("input_b"), F.col("g.b.value").alias("value_b"), F.col("n").alias("n_positive"),
        (F.col("missed") / F.col("n")).alias("miss_rate"),
        ((F.col("all_missed") - F.col("missed")) / rest).alias("other_miss_rate"),
        F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / rest)).alias("spread"),
    )
    z = (F.col("miss_rate") - F.col("other_miss_rate")) / F.col("spread")
    return rated.withColumn("z", z).where(F.col("z") >= min_z).drop("spread")


def event_free_share(timed: DataFrame) -> DataFrame:
    """The product-limit curve per model_name and flagged, of rows with days and label.

    Rows are counted per day first, so the running sums go over days, not scores.
    """
    daily = timed.groupBy("model_name", "flagged", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_events")
    )
    group = Window.partitionBy("model_name", "flagged")
    at_risk = F.sum("n").over(group.orderBy(F.desc("days")))
    counted = daily.select("model_name", "flagged", "days", at_risk.alias("n_at_risk"), "n_events").where("n_events > 0")
    left = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(group.orderBy("days"))
    return counted.withColumn("event_free_share", left)


def event_free_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the share of patients without a cardiac event falls with the days since scoring.

    An event counts on the day of its first report. Patients whose current outcome is 0 are
    followed until that was reported.
    """
    followups = read_table(spark, data_dir, "followups")
    ends = followups.where("outcome is not null").groupBy("request_id").agg(
        F.max(F.struct("observed_at", F.col("outcome").cast("int").alias("label"))).alias("last"),
        F.min(F.when(F.col("outcome") == 1, F.col("observed_at"))).alias("event_at"),
    )
    end = F.when(F.col("last.label") == 1, F.col("event_at")).otherwise(F.col("last.observed_at"))
    ends = ends.select("request_id", F.col("last.label").alias("label"), end.alias("end"))
    scores = read_table(spark, data_dir, "score_log").where(valid_score("risk_score")).join(ends, "request_id")
    passed = F.unix_micros(F.col("end").cast("timestamp")) - F.unix_micros(F.col("scored_at").cast("timestamp"))
    return event_free_share(scores.where(passed >= 0).select(
        "model_name", (F.col("risk_score") >= F.col("threshold_used")).alias("flagged"), F.floor(passed / DAY).cast("int").alias("days"), "label"
    ))


FOLLOWUP_WORKLIST_SQL = """
WITH sent AS (
  SELECT * FROM screening_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
), scored AS (
  SELECT s.*, r.site_code, r.patient_ref, CASE WHEN r.patient_ref IS NULL THEN r.request_id END AS alone
  FROM score_log s JOIN sent r USING (request_id) WHERE s.risk_score IS NOT NULL AND NOT isnan(s.risk_score)
), newest AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY patient_ref, alone ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT n.site_code, n.patient_ref, n.request_id, n.score_id, n.model_name, n.risk_score, n.threshold_used, n.scored_at,
       e.risk_score AS previous_score
FROM newest n LEFT JOIN scored e ON e.patient_ref = n.patient_ref AND e.model_name = n.model_name AND e.request_id <> n.request_id
WHERE n.risk_score >= n.threshold_used AND n.request_id NOT IN (SELECT request_id FROM followups WHERE outcome IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY n.request_id ORDER BY e.scored_at DESC NULLS LAST, e.score_id DESC) = 1
"""

_VALUES = {c: f"{c}::INTEGER::VARCHAR" for c in schema.REQUEST_BINARY} | {
    "age": "CASE WHEN age BETWEEN 1 AND 120 THEN (floor(age / 10) * 10)::INTEGER::VARCHAR END"
}

WEAK_GROUPS_SQL = LABELLED_SCORES_SQL + TYPED_REQUESTS_SQL + f"""
, ill AS (
  SELECT l.score_id, l.model_name, (l.risk_score < l.threshold_used)::INTEGER AS missed, a.*
  FROM labelled l JOIN asked a USING (request_id) WHERE l.label = 1
), traits AS (
  {" UNION ALL ".join(f"SELECT score_id, model_name, missed, '{c}' AS i, {_VALUES.get(c, c)} AS v FROM ill" for c in TRAITS)}
), held AS (SELECT * FROM traits WHERE v IS NOT NULL
), grouped AS (
  SELECT model_name, missed, i AS ia, v AS va, NULL AS ib, NULL AS vb FROM held
  UNION ALL
  SELECT a.model_name, a.missed, a.i, a.v, b.i, b.v FROM held a JOIN held b ON a.score_id = b.score_id AND a.i < b.i
), counted AS (SELECT model_name, ia, va, ib, vb, count(*) AS n, sum(missed) AS k FROM grouped GROUP BY ALL
), total AS (SELECT model_name, count(*) AS tn, sum(missed) AS tk FROM ill GROUP BY ALL
), rated AS (
  SELECT model_name, ia, va, ib, vb, n, (k / n)::DOUBLE AS rate, ((tk - k) / (tn - n))::DOUBLE AS other, (tk / tn)::DOUBLE AS p, tn - n AS m
  FROM counted JOIN total USING (model_name) WHERE n >= 20 AND tn > n AND tk BETWEEN 1 AND tn - 1
)
SELECT model_name, ia, va, ib, vb, n, rate, other, (rate - other) / sqrt(p * (1 - p) * (1.0::DOUBLE / n + 1.0::DOUBLE / m)) AS z
FROM rated WHERE z >= 2
"""

EVENT_FREE_CURVE_SQL = LABELLED_SCORES_SQL + """
, ends AS (
  SELECT l.request_id, l.outcome AS label,
         CASE WHEN l.outcome = 1 THEN min(f.observed_at) FILTER (WHERE f.outcome = 1) ELSE max(l.observed_at) END AS ends_at
  FROM latest l JOIN followups f USING (request_id) GROUP BY l.request_id, l.outcome
), timed AS (
  SELECT s.model_name, s.risk_score >= s.threshold_used AS flagged, e.label,
         ((epoch_us(e.ends_at) - epoch_us(s.scored_at)) // 86400000000)::INTEGER AS days
  FROM labelled l JOIN score_log s USING (score_id) JOIN ends e ON e.request_id = s.request_id WHERE s.scored_at <= e.ends_at
), days AS (
  SELECT e.model_name, e.flagged, e.days, sum(e.label)::BIGINT AS n_events,
         (SELECT count(*) FROM timed t WHERE t.model_name = e.model_name AND t.flagged = e.flagged AND t.days >= e.days) AS n_at_risk
  FROM timed e GROUP BY ALL HAVING sum(e.label) > 0
)
SELECT model_name, flagged, days, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY model_name, flagged ORDER BY days) AS event_free_share
FROM days
"""
