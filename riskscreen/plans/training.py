"""Training jobs: splits, fitted feature values, classifiers and their scores.

All jobs start from the cleaned patient records. The seeded stratified split is
written once per job to the work folder and read back, so every fit and score of
that job sees the same rows and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import curves, features, models, splits, tree_search
from riskscreen.plans.intake import CLEANED_PATIENTS_SQL, cleaned_patients
from riskscreen.session import side_by_side, work_dir
from riskscreen.sources.tables import read_table

SPEC = schema.FeatureSpec()


def split_patients(spark: SparkSession, data_dir: str, seed: int = schema.SEED, out_dir: str | None = None) -> DataFrame:
    """Cleaned records with `split` and `rank`, stored once and read back."""
    out = out_dir or work_dir(spark, "split")
    split = splits.stratified_split(cleaned_patients(spark, data_dir), spec=schema.SplitSpec(seed=seed))
    split.write.mode("overwrite").parquet(f"{out}/split")
    return spark.read.parquet(f"{out}/split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 split with exact class shares: patient_id, label, split."""
    return split_patients(spark, data_dir).select(schema.IDENTIFIER, schema.LABEL, "split")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three class-balanced folds of the training rows."""
    return splits.assign_folds(split_patients(spark, data_dir), k).select(schema.IDENTIFIER, schema.LABEL, "fold")


def union_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation rows for the final refit, duplicates kept."""
    s = split_patients(spark, data_dir)
    return s.where(F.col("split").isin(splits.TRAIN, splits.VALIDATION)).select(
        schema.IDENTIFIER, schema.LABEL, "split"
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positive rate per split, and for train plus validation."""
    return splits.split_profile(split_patients(spark, data_dir))


def _imputed(df: DataFrame) -> DataFrame:
    return features.MedianImputer(SPEC.numeric)._fit(df).transform(df)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training median of each numeric feature."""
    return features.MedianImputer(SPEC.numeric).medians_frame(cleaned_patients(spark, data_dir))


def impute_median_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate median of each numeric feature, rank within relative_error * n of the middle."""
    est = features.MedianImputer(SPEC.numeric, relativeError=relative_error)
    return est.medians_frame(cleaned_patients(spark, data_dir)).withColumnRenamed("median", "median_approx")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each flag, ties to the smallest."""
    return features.ModeImputer(SPEC.binary).modes_frame(cleaned_patients(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each numeric feature after median imputation."""
    return features.StandardScaler(SPEC.numeric).stats_frame(_imputed(cleaned_patients(spark, data_dir)))


def _onehot_cols(options: schema.ChainOptions) -> list[str]:
    return [c for c in SPEC.categorical if not (options.use_target_encoding and c == SPEC.target_encoded)]


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One slot per training category of each one-hot feature (the tree encoding)."""
    enc = features.OneHotEncoder(_onehot_cols(schema.ChainOptions.tree()), dropFirst=False)
    return enc.slots_frame(cleaned_patients(spark, data_dir))


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same slots without each feature's first category (the linear encoding)."""
    enc = features.OneHotEncoder(_onehot_cols(schema.ChainOptions.linear()), dropFirst=True)
    return enc.slots_frame(cleaned_patients(spark, data_dir))


def target_encode_fit(spark: SparkSession, data_dir: str, smoothing: float = 20.0) -> DataFrame:
    """Smoothed positive rate per country, with the prior on the null row."""
    return features.TargetEncoder(SPEC.target_encoded, smoothing=smoothing).rates_frame(cleaned_patients(spark, data_dir))


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's country encoded by the rate fitted on the patient records."""
    rates = target_encode_fit(spark, data_dir).select("country", "rate")
    prior = rates.where("country is null").select("rate").first()[0]
    req = read_table(spark, data_dir, "screening_requests").select("request_id", F.col("country").cast("string"))
    return req.join(rates.where("country is not null"), "country", "left").select(
        "request_id", "country", F.coalesce("rate", F.lit(prior)).alias("country_risk")
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows and the weight n / (2 * rows of the label)."""
    return class_weights(cleaned_patients(spark, data_dir))


def class_weights(df: DataFrame, label_col: str = schema.LABEL) -> DataFrame:
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per label value, so the total is a window over a handful of rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        F.col(label_col).cast("int").alias("label"), "n_rows", (total / (2.0 * F.col("n_rows"))).alias("weight")
    )


def _options(kind: str, interactions: bool = False) -> schema.ChainOptions:
    return schema.ChainOptions.linear(interactions) if kind == "logistic_regression" else schema.ChainOptions.tree()


def assemble_features(spark: SparkSession, data_dir: str, kind: str = "logistic_regression",
                      interactions: bool = False) -> DataFrame:
    """Every cleaned record's feature vector, with the chain fitted on all records."""
    df = cleaned_patients(spark, data_dir)
    chain = Pipeline(stages=features.feature_stages(SPEC, _options(kind, interactions))).fit(df)
    return chain.transform(df).select(features.FEATURES)


def feature_chain(spark: SparkSession, data_dir: str, interactions: bool = False) -> DataFrame:
    """Held-out rows transformed by the feature chain fitted on train rows only."""
    s = split_patients(spark, data_dir)
    chain = Pipeline(stages=features.feature_stages(SPEC, _options("logistic_regression", interactions)))
    fitted = chain.fit(s.where(F.col("split") == splits.TRAIN))
    held = s.where(F.col("split") != splits.TRAIN)
    return fitted.transform(held).select("split", schema.LABEL, features.FEATURES)


def fit_logistic(train: DataFrame, interactions: bool, max_iter: int, balanced: bool = False) -> PipelineModel:
    data = train.withColumn("_weight", models.balanced_weight(train)) if balanced else train
    pipe = models.model_chain(
        "logistic_regression", SPEC, _options("logistic_regression", interactions), max_iter,
        weight_col="_weight" if balanced else "",
    )
    return pipe.fit(data)


def _coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    lr = models.classifier_of(model)
    rows = [(-1, float(lr.intercept))] + [(i, float(w)) for i, w in enumerate(lr.coefficients)]
    return spark.createDataFrame(rows, "position int, coefficient double")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_patients(spark, data_dir).where(F.col("split") == splits.TRAIN)


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic coefficients on the linear features of the train rows (intercept at -1)."""
    return _coefficients(spark, fit_logistic(_train(spark, data_dir), False, 1000))


def logreg_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit with class-balanced row weights."""
    return _coefficients(spark, fit_logistic(_train(spark, data_dir), False, 1000, balanced=True))


def logreg_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit with pairwise products of the scaled numerics (the shipped model)."""
    return _coefficients(spark, fit_logistic(_train(spark, data_dir), True, 2000))


def fit_gbt(train: DataFrame, **settings) -> PipelineModel:
    return models.model_chain("tree", SPEC, schema.ChainOptions.tree(), gbt=settings).fit(train)


def split_quality(scored: DataFrame) -> DataFrame:
    """Rows, ROC AUC and average precision of scores per split."""
    curve = curves.count_curve(scored, ["split"], models.SCORE, schema.LABEL)
    return curves.curve_summary(curve, ["split"]).select("split", "n_rows", "n_positive", "roc_auc", "average_precision")


def gbt_fit(spark: SparkSession, data_dir: str, max_iter: int = 200, max_depth: int = 6,
            step_size: float = 0.1, max_bins: int = 255) -> DataFrame:
    """Boosted trees fitted on the train rows; reports quality on every split."""
    s = split_patients(spark, data_dir)
    model = fit_gbt(s.where(F.col("split") == splits.TRAIN), max_iter=max_iter, max_depth=max_depth,
                    step_size=step_size, max_bins=max_bins)
    return split_quality(model.transform(s))


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's class-1 probability under the interactions model fitted on train rows."""
    s = split_patients(spark, data_dir)
    model = fit_logistic(s.where(F.col("split") == splits.TRAIN), True, 2000)
    return model.transform(s).select("split", schema.LABEL, models.SCORE)


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's score and default decision (score > 0.5)."""
    return predict_proba(spark, data_dir).withColumn("prediction", (F.col(models.SCORE) > 0.5).cast("int"))


def cross_validate(folded: DataFrame, build, k: int = 3) -> DataFrame:
    """Average precision per fold of a chain refitted on the other folds, plus the mean.

    Each fold is a fit on the other folds and one evaluation job on its own rows;
    only the per-fold numbers are gathered into the result. The folds run side by side.
    """
    spark = folded.sparkSession
    evaluator = models.AveragePrecisionEvaluator()

    def run(f: int) -> tuple:
        fit_rows = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        model = build().fit(fit_rows)
        scored = model.transform(held)
        return f, fit_rows.count(), held.count(), evaluator.evaluate(scored)

    rows = side_by_side(spark, run, range(k))
    mean = sum(r[3] for r in rows) / len(rows)
    rows.append((None, None, None, mean))
    return spark.createDataFrame(rows, "fold int, n_fit long, n_scored long, average_precision double")


def cross_validate_config(spark: SparkSession, data_dir: str, kind: str = "logistic_regression", k: int = 3) -> DataFrame:
    """Average precision of one configuration over stratified folds of the train rows."""
    folded = splits.assign_folds(split_patients(spark, data_dir), k)

    def build():
        if kind == "logistic_regression":
            return models.model_chain(kind, SPEC, _options(kind), 1000)
        return models.model_chain("tree", SPEC, schema.ChainOptions.tree())

    return cross_validate(folded, build, k)


# The search space of the tuned trees.
TREE_GRID = {
    "max_iter": [100, 200, 300],
    "max_depth": [3, 5, 7, 9, 30],
    "step_size": [0.01, 0.05, 0.1, 0.2],
    "min_instances": [10, 20, 30],
}


def draw_settings(n: int, seed: int = schema.SEED, grid: dict = TREE_GRID) -> list[dict]:
    """n distinct settings drawn without replacement from the grid, seeded."""
    keys = sorted(grid)
    points = [[]]
    for k in keys:
        points = [p + [v] for p in points for v in grid[k]]
    rng = random.Random(seed)
    picked = rng.sample(points, min(n, len(points)))
    return [dict(zip(keys, p)) for p in picked]


def random_search(folded: DataFrame, settings: Sequence[dict], k: int = 3,
                  sample_rows: int = tree_search.SAMPLE_ROWS) -> tuple[DataFrame, dict]:
    """Mean fold average precision per setting, and the best setting (ties to the earlier draw)."""
    spark = folded.sparkSession
    scores = tree_search.search_scores(
        folded, settings, lambda: features.feature_stages(SPEC, schema.ChainOptions.tree()), SPEC.label, k, sample_rows
    )
    found = {r.candidate: r.mean_average_precision for r in tree_search.mean_precision(scores).collect()}
    names = sorted(settings[0])
    rows = [(i, *[st[n] for n in names], found[i]) for i, st in enumerate(settings)]
    types = ", ".join(f"{n} double" if isinstance(settings[0][n], float) else f"{n} long" for n in names)
    table = spark.createDataFrame(rows, f"candidate int, {types}, mean_average_precision double")
    return table, dict(settings[max(found, key=lambda i: (found[i], -i))])


def random_search_cv(spark: SparkSession, data_dir: str, n_settings: int = 30, k: int = 3) -> DataFrame:
    """Tune boosted trees by mean fold average precision and refit the best on all train rows.

    Returns one row per candidate setting with its mean score and whether it won,
    plus the refitted winner's average precision on the validation rows.
    """
    s = split_patients(spark, data_dir)
    table, best = random_search(splits.assign_folds(s, k), draw_settings(n_settings), k)
    model = fit_gbt(s.where(F.col("split") == splits.TRAIN), **best)
    held = model.transform(s.where(F.col("split") == splits.VALIDATION))
    ap = models.AveragePrecisionEvaluator().evaluate(held)
    is_best = F.lit(True)
    for name, v in best.items():
        is_best = is_best & (F.col(name) == F.lit(v))
    return table.select("*", is_best.alias("selected"), F.when(is_best, F.lit(ap)).alias("validation_average_precision"))


IMPUTE_MEDIAN_SQL = CLEANED_PATIENTS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, median({c})::DOUBLE AS median FROM clean" for c in schema.NUMERIC_FEATURES
)

IMPUTE_MODE_SQL = CLEANED_PATIENTS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM clean WHERE {c} IS NOT NULL "
    f"GROUP BY {c}) ORDER BY n DESC, v LIMIT 1)::DOUBLE AS mode"
    for c in schema.BINARY_FEATURES
)

STANDARD_SCALE_SQL = CLEANED_PATIENTS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale "
    f"FROM (SELECT coalesce({c}, (SELECT median({c}) FROM clean)) AS v FROM clean)"
    for c in schema.NUMERIC_FEATURES
)

TARGET_ENCODE_FIT_SQL = CLEANED_PATIENTS_SQL + """
, prior AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, avg(label::DOUBLE) AS p FROM clean)
SELECT country, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_positive,
       (count(*) FILTER (WHERE label = 1) + 20.0 * (SELECT p FROM prior)) / (count(*) + 20.0) AS rate
FROM clean WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT NULL, n, pos, p FROM prior
"""

BALANCED_WEIGHTS_SQL = CLEANED_PATIENTS_SQL + """
SELECT label, count(*) AS n_rows, (SELECT count(*) FROM clean) / (2.0 * count(*)) AS weight
FROM clean GROUP BY label
"""
