"""What the model is fed: how far requests drift from its training records, and which inputs it relies on."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import cleaning, features, models, outcomes, splits
from riskscreen.operators.boosting import flat_features
from riskscreen.operators.models import LinearScoreModel, linear_margins
from riskscreen.operators.ordered import descending_running_totals, hash_prefix_rank
from riskscreen.plans.intake import CLEANED_PATIENTS_SQL, TYPED_REQUESTS_SQL, cleaned_patients
from riskscreen.plans.serving import ensure_package, load_package
from riskscreen.session import materialize
from riskscreen.sources.tables import read_table

NUMBERS = (*schema.NUMERIC_FEATURES, *schema.BINARY_FEATURES)
BUCKETS = 8
PART_ROWS = 200_000  # about so many scores are sorted by one task


def value_counts(df: DataFrame, keys: list[str], columns: tuple[str, ...], kind: str) -> DataFrame:
    """How often each value of each column occurs: keys, input, value, n; nulls are left out."""
    cells = F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast(kind).alias("value")) for c in columns])
    rows = df.select(*keys, F.explode(cells).alias("c")).select(*keys, "c.*").where("value is not null")
    return rows.groupBy(*keys, "input", "value").agg(F.count(F.lit(1)).alias("n"))


def number_shift(trained: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """The largest distance between the two sides' distribution functions, per group and input.

    Between two neighbouring values of the requests their function stands still while the
    other one only moves one way, so the largest distance lies at or just below a request's
    value. The training values are therefore ranked once, not once per group.
    """
    places = trained.unionByName(asked.select("input", "value").distinct().withColumn("n", F.lit(0).cast("long")))
    places = places.groupBy("input", "value").agg(F.sum("n").alias("at"))
    up = descending_running_totals(places, ["input"], "value", ["at"], ["above"], BUCKETS)
    group = [*keys, "input"]
    ours = descending_running_totals(asked, group, "value", ["n"], ["n_above"], BUCKETS)
    totals = trained.groupBy("input").agg(F.sum("n").alias("trained"))
    sizes = asked.groupBy(*group).agg(F.sum("n").alias("asked"))
    both = ours.join(up, ["input", "value"]).join(totals, "input").join(sizes, group)
    at_least = F.abs(F.col("above") / F.col("trained") - F.col("n_above") / F.col("asked"))
    more = F.abs((F.col("above") - F.col("at")) / F.col("trained") - (F.col("n_above") - F.col("n")) / F.col("asked"))
    return both.groupBy(*group).agg(F.max(F.greatest(at_least, more)).alias("shift"))


def category_shift(trained: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """Half the summed difference of the two sides' shares over all texts, per group and input."""
    group = [*keys, "input"]
    totals = trained.groupBy("input").agg(F.sum("n").alias("trained"))
    sizes = asked.groupBy(*group).agg(F.sum("n").alias("asked"))
    both = asked.join(trained.withColumnRenamed("n", "at"), ["input", "value"], "left").join(totals, "input").join(sizes, group)
    before = F.coalesce("at", F.lit(0)) / F.col("trained")
    apart = F.sum(F.abs(before - F.col("n") / F.col("asked")))
    return both.groupBy(*group).agg(((apart + 1.0 - F.sum(before)) / 2.0).alias("shift"))


def input_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of receipt and input, how unlike the training records the requests are.

    shift is 0 for equal distributions and at most 1; it is null where a side has no values.
    """
    roles = schema.FeatureSpec().role_columns()
    trained = materialize(cleaned_patients(spark, data_dir).select(*roles))
    requests = outcomes.dedupe_requests(read_table(spark, data_dir, "screening_requests"))
    asked = cleaning.coerce_requests(requests, ("received_at",))
    asked = materialize(asked.withColumn("month", F.trunc("received_at", "month")).select("month", *roles))
    counts = {kind: (materialize(value_counts(trained, [], columns, kind)), materialize(value_counts(asked, ["month"], columns, kind)))
              for kind, columns in (("double", NUMBERS), ("string", schema.CATEGORICAL_FEATURES))}
    shifts = number_shift(*counts["double"], ["month"]).unionByName(category_shift(*counts["string"], ["month"]))

    def missing(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        size = F.count(F.lit(1))
        rows = df.groupBy(*keys).agg(size.alias("n"), *[F.count(c).alias(c) for c in roles])
        share = lambda c: F.when(F.col("n") > 0, 1.0 - F.col(c) / F.col("n"))
        cells = F.array(*[F.struct(F.lit(c).alias("input"), share(c).alias(name)) for c in roles])
        return rows.select(*keys, "n", F.explode(cells).alias("c")).select(*keys, "n", "c.*")

    asked_missing = missing(asked, ["month"], "request_missing").withColumnRenamed("n", "n_requests")
    rows = asked_missing.join(missing(trained, [], "train_missing").drop("n"), "input")
    return rows.join(shifts, ["month", "input"], "left").select(
        "month", "input", "n_requests", "train_missing", "request_missing", "shift"
    )


def exchanged(rows: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """rows, once per shuffle, beside another random row: shuffle, own, other.

    The rows lie in a random but fixed order, and each shuffle pairs every row with the one a
    random distance further on, round the end. So every row is the other one exactly once,
    and no task sorts the whole table.
    """
    whole = F.struct(*rows.columns)
    keyed = rows.select(whole.alias("own"), F.sha2(F.concat(F.lit(f"{seed}:"), F.to_json(whole)), 256).alias("key"))
    ranked = materialize(hash_prefix_rank(keyed, [], "key", []).select("own", (F.col("rank") - 1).alias("place")))
    n = ranked.count()
    draw = random.Random(seed)
    steps = [F.lit(draw.randrange(1, n) if n > 1 else 0).cast("long") for _ in range(shuffles)]
    donors = ranked.select(F.col("own").alias("other"), "place", F.posexplode(F.array(*steps)).alias("shuffle", "step"))
    donors = donors.select("other", "shuffle", ((F.col("place") + F.col("step")) % F.lit(max(n, 1))).alias("place"))
    return ranked.join(donors, "place").select("shuffle", "own", "other")


def score_blocks(pairs: DataFrame, model: LinearScoreModel, moved: dict[str, list[int]], cuts: list[float]) -> DataFrame:
    """Scores of the rows under each exchange, in blocks by range of score: input, shuffle, part, positives, negatives.

    pairs holds shuffle, label, and the features own and other. moved names the features that
    an input takes from the other row. The first shuffle's rows are also scored as they are, as input ''.
    """
    weights, intercept, products_of = model.coefficients, model.intercept, model.getOrDefault(model.productsOf)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shuffles, labels = (b.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            own, other = (np.ascontiguousarray(flat_features(b.column(i)).T) if b.num_rows else None for i in (2, 3))
            for shuffle in np.unique(shuffles):
                here = shuffles == shuffle
                x, y, label = own[:, here], other[:, here], labels[here]
                out = []
                for name, places in [*moved.items(), *([("", [])] if shuffle == 0 else [])]:
                    mixed = x.copy()
                    mixed[places] = y[places]
                    with np.errstate(over="ignore"):
                        scores = 1.0 / (1.0 + np.exp(-linear_margins(mixed, weights, intercept, products_of)))
                    sides = [np.sort(scores[label == v]) for v in (1, 0)]
                    parts = [np.split(side, np.searchsorted(side, cuts)) for side in sides]
                    out += [(name, int(shuffle), k, p.tobytes(), n.tobytes()) for k, (p, n) in enumerate(zip(*parts)) if len(p) or len(n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["input", "shuffle", "part", "positives", "negatives"])

    return pairs.select("shuffle", "label", "own", "other").mapInArrow(
        score, "input string, shuffle long, part long, positives binary, negatives binary"
    )


def block_precision(blocks: DataFrame) -> DataFrame:
    """Exact average precision per input and shuffle of scores in blocks; each task sorts one range of scores."""
    keys = ["input", "shuffle"]
    count = lambda side: F.sum(F.octet_length(side) / 8).cast("long")
    sizes = blocks.groupBy(*keys, "part").agg(count("positives").alias("p"), count("negatives").alias("n"))
    above = Window.partitionBy(*keys).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "part", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "pn"])

    def precision(t: pa.Table) -> pa.Table:
        positives, negatives = (np.sort(np.frombuffer(b"".join(t[c].to_pylist()))) for c in ("positives", "negatives"))
        scores, times = np.unique(positives, return_counts=True)
        tp = t["p_above"][0].as_py() + len(positives) - np.searchsorted(positives, scores)
        fp = t["n_above"][0].as_py() + len(negatives) - np.searchsorted(negatives, scores)
        found = [float((times * (tp / (tp + fp))).sum())], [len(positives)]
        return pa.table([*(t[c][:1] for c in (*keys, "part")), *found], names=[*keys, "part", "precision", "positives"])

    summed = blocks.join(offsets, [*keys, "part"]).groupBy(*keys, "part").applyInArrow(
        precision, "input string, shuffle long, part long, precision double, positives long"
    )
    # added up in the order of the parts, so that equal scores give equal results to the last bit
    ordered = F.array_sort(F.collect_list(F.struct("part", "precision")))
    total = F.aggregate(ordered, F.lit(0.0), lambda at, r: at + r["precision"])
    by_shuffle = summed.groupBy(*keys).agg(total.alias("total"), F.sum("positives").alias("P"))
    return by_shuffle.select(*keys, F.when(F.col("P") > 0, F.col("total") / F.col("P")).otherwise(0.0).alias("average_precision"))


def importance_of_inputs(model: PipelineModel, rows: DataFrame, shuffles: int = 5, seed: int = schema.SEED) -> DataFrame:
    """Average precision of the rows, and what is left of it when one input's values change places.

    A row without a value passes that on as well. The two numbers of a blood pressure move together.
    Every feature comes from one input, so the features of a pair of rows are worked out once and
    then put together anew for each input.
    """
    roles = schema.FeatureSpec().role_columns()
    rows = rows.select(*roles, schema.LABEL)
    chain, linear = PipelineModel(model.stages[:-1]), model.stages[-1]
    source = features.inputs_of_features(model.stages)
    parts = {i: schema.PAIR_PARTS if i == schema.PAIR else (i,) for i in schema.SCORING_INPUTS}
    moved = {i: [k for k, c in enumerate(source) if c in columns] for i, columns in parts.items()}
    column = features.FACTORS if linear.getOrDefault(linear.productsOf) else features.FEATURES

    pairs = exchanged(rows, shuffles, seed)
    own = chain.transform(pairs.select("shuffle", "other", "own.*")).select("shuffle", "other", schema.LABEL, F.col(column).alias("own"))
    pairs = chain.transform(own.select("shuffle", F.col(schema.LABEL).alias("_label"), F.col("own").alias("_own"), "other.*"))
    pairs = pairs.select("shuffle", F.col("_label").alias("label"), F.col("_own").alias("own"), F.col(column).alias("other"))
    n = rows.count()
    shares = [k * PART_ROWS / n for k in range(1, -(-n // PART_ROWS))]
    cuts = model.transform(rows).agg(F.percentile_approx(models.SCORE, shares, 1_000)).first()[0] if shares else []
    quality = block_precision(materialize(score_blocks(pairs, linear, moved, sorted(set(cuts)))))
    quality = materialize(quality.groupBy("input").agg(F.avg("average_precision").alias("shuffled")))
    baseline = quality.where("input = ''").first()
    return quality.where("input <> ''").select(
        "input", F.lit(baseline.shuffled if baseline else None).cast("double").alias("baseline"), "shuffled"
    ).withColumn("importance", F.col("baseline") - F.col("shuffled"))


def input_importance(spark: SparkSession, data_dir: str, shuffles: int = 5, seed: int = schema.SEED) -> DataFrame:
    """The ranking quality that the final model loses on test rows when an input's values are exchanged among them."""
    package = ensure_package(spark, data_dir)
    rows = spark.read.parquet(f"{package}/split/split").where(F.col("split") == splits.TEST)
    return importance_of_inputs(load_package(spark, package).model, rows, shuffles, seed)


def _shift_sql(columns: tuple[str, ...], kind: str, distance: str) -> str:
    """Shifts by their definition: every value of either side is looked up in both."""
    cells = lambda view, month: "\nUNION ALL\n".join(
        f"SELECT {month} AS month, '{c}' AS input, {c}::{kind} AS v FROM {view} WHERE {c} IS NOT NULL" for c in columns
    )
    return f"""
, t_{kind} AS (SELECT input, v, count(*) AS n FROM ({cells("clean", "NULL")}) GROUP BY ALL)
, r_{kind} AS (SELECT month, input, v, count(*) AS n FROM ({cells("asked", "date_trunc('month', received_at)::DATE")}) GROUP BY ALL)
, v_{kind} AS (
  SELECT DISTINCT g.month, g.input, t.v FROM (SELECT DISTINCT month, input FROM r_{kind}) g JOIN t_{kind} t USING (input)
  UNION SELECT month, input, v FROM r_{kind}
), s_{kind} AS (
  SELECT v.month, v.input, v.v, coalesce(t.n, 0) / sum(coalesce(t.n, 0)) OVER g AS p, coalesce(r.n, 0) / sum(coalesce(r.n, 0)) OVER g AS q
  FROM v_{kind} v LEFT JOIN t_{kind} t ON t.input = v.input AND t.v = v.v
  LEFT JOIN r_{kind} r ON r.month = v.month AND r.input = v.input AND r.v = v.v
  WINDOW g AS (PARTITION BY v.month, v.input)
), d_{kind} AS ({distance.format(s=f"s_{kind}")})
"""


INPUT_SHIFT_SQL = (
    CLEANED_PATIENTS_SQL + TYPED_REQUESTS_SQL
    + _shift_sql(NUMBERS, "DOUBLE", """
  SELECT month, input, max(abs(d)) AS shift
  FROM (SELECT month, input, sum(p - q) OVER (PARTITION BY month, input ORDER BY v) AS d FROM {s}) GROUP BY ALL""")
    + _shift_sql(schema.CATEGORICAL_FEATURES, "VARCHAR", """
  SELECT month, input, sum(abs(p - q)) / 2 AS shift FROM {s} GROUP BY ALL""")
    + ", missing AS (" + "\nUNION ALL\n".join(
        f"SELECT date_trunc('month', received_at)::DATE AS month, '{c}' AS input, count(*) AS n_requests, "
        f"(SELECT 1.0 - count({c}) / count(*) FROM clean)::DOUBLE AS train_missing, "
        f"(1.0 - count({c}) / count(*))::DOUBLE AS request_missing FROM asked GROUP BY 1"
        for c in schema.FeatureSpec().role_columns()
    ) + """)
SELECT m.month, m.input, n_requests, train_missing, request_missing, coalesce(d.shift, c.shift)::DOUBLE AS shift
FROM missing m LEFT JOIN d_DOUBLE d ON d.month = m.month AND d.input = m.input
LEFT JOIN d_VARCHAR c ON c.month = m.month AND c.input = m.input
"""
)
