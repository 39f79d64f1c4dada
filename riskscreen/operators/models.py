"""Classifiers on the assembled features, and scoring with fitted chains.

Logistic regression minimises ½(‖w‖² + b²) + C·Σ weight·logloss, with the
intercept penalised like the weights, by Newton's method:
each iteration is one pass over the training rows in which every task
reduces its rows to a gradient and a Hessian with NumPy, and a grouped sum adds
the partial results, so the driver only ever holds p + p² numbers. It converges
to machine precision in about ten passes. The features are worked out once and
cached in blocks, with 0/1 columns as bytes and without the pairwise products,
which every pass multiplies again: so a row takes an eighth of the space.

The fitted model scores with 1 / (1 + exp(−(w·x + b))): a plain expression, or with
products w·x + b summed by NumPy, many rows at a time and in the same order.

Boosted trees are fitted by `boosting`; their score is the class-1 probability.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import features
from riskscreen.operators.boosting import BoostedTrees, flat_features
from riskscreen.operators.curves import count_curve, curve_summary

SCORE = "score"
PREDICTION = "prediction"


def linear_score(feats: Column, coefficients: Sequence[float], intercept: float) -> Column:
    """1 / (1 + exp(-(b + sum_i w_i x_i))), summed left to right.

    The features array is referenced once (a zip with the constant weights, then
    a fold), so the optimizer never copies the feature expressions per weight.
    """
    weights = F.array(*[F.lit(float(w)) for w in coefficients]) if coefficients else F.array().cast("array<double>")
    z = F.aggregate(F.zip_with(feats, weights, lambda x, w: x * w), F.lit(float(intercept)), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def linear_margins(x: np.ndarray, coefficients: Sequence[float], intercept: float, products_of: int) -> np.ndarray:
    """b + sum_i w_i x_i of each column of x, summed in order; the products that follow the first
    `products_of` features are left out of x and multiplied here."""
    first, second = np.triu_indices(products_of, 1)
    z = np.full(x.shape[1], float(intercept))
    for row, w in zip(x[:products_of], coefficients):
        z += row * w
    for i, j, w in zip(first, second, coefficients[products_of:]):
        z += x[i] * x[j] * w
    for row, w in zip(x[products_of:], coefficients[products_of + len(first) :]):
        z += row * w
    return z


NOISE = 1e-7  # relative step size below which rounding may keep a fit from settling further


class PenalizedLogisticRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression with the intercept penalised like the weights."""

    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> features", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "row weight column, or empty", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "iteration limit", TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", TypeConverters.toFloat)
    productsOf = Param(Params._dummy(), "productsOf", "number of leading features followed by all their pairwise products, or 0",
                       TypeConverters.toInt)

    def __init__(self, featuresCol: str = features.FEATURES, labelCol: str = schema.LABEL, weightCol: str = "",
                 C: float = 1.0, maxIter: int = 1000, tol: float = 1e-12, productsOf: int = 0):
        super().__init__()
        self._set(productsOf=productsOf, featuresCol=featuresCol, labelCol=labelCol, weightCol=weightCol, C=C, maxIter=maxIter, tol=tol)

    def _fit(self, df: DataFrame) -> "LinearScoreModel":
        x, y = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        wcol = self.getOrDefault(self.weightCol)
        w = F.col(wcol).cast("double") if wcol else F.lit(1.0)
        products_of = self.getOrDefault(self.productsOf)
        whole = features.FACTORS not in df.columns or not products_of
        cached = F.col(x if whole else features.FACTORS)
        rows = df.select(cached.alias("x"), F.col(y).cast("double").alias("y"), w.alias("w")).where(F.col("w") > 0)
        first = rows.select(F.size("x").alias("p")).first()
        if first is None:
            raise ValueError("logistic regression needs rows with positive weight")
        p = first.p + 1 + (0 if whole else products_of * (products_of - 1) // 2)
        c = self.getOrDefault(self.C)
        beta, before = np.zeros(p), np.inf
        blocks = feature_blocks(rows, products_of if whole else 0).persist()
        try:
            for _ in range(self.getOrDefault(self.maxIter)):
                grad, hess = newton_terms(blocks, beta, p, products_of)
                grad = c * grad + beta
                hess = c * hess + np.eye(p)
                step = np.linalg.solve(hess, grad)
                beta = beta - step
                size = np.max(np.abs(step)) / max(1.0, np.max(np.abs(beta)))
                # steps shrink quadratically near the optimum; tiny ones that no longer shrink are rounding noise
                if size <= self.getOrDefault(self.tol) or (size <= NOISE and size >= before / 2):
                    break
                before = size
            else:
                raise RuntimeError(f"logistic regression did not converge in {self.getOrDefault(self.maxIter)} steps")
        finally:
            blocks.unpersist()
        return LinearScoreModel(x, beta[1:].tolist(), float(beta[0]), products_of)


def feature_blocks(rows: DataFrame, products_of: int) -> DataFrame:
    """Rows of x, y, w in blocks: which columns hold only 0 and 1, these as bytes, the others, y and w.

    The products that follow the first `products_of` columns are left out.
    """
    after = products_of + products_of * (products_of - 1) // 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = flat_features(b.column(0))
                x = np.hstack([x[:, :products_of], x[:, after:]])
                flags = ((x == 0) | (x == 1)).all(0)
                parts = flags, x[:, flags].astype(np.uint8), x[:, ~flags], *(b.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
                yield pa.record_batch([pa.array([v.tobytes()], pa.binary()) for v in parts], ["flags", "bits", "x", "y", "w"])

    return rows.mapInArrow(pack, "flags binary, bits binary, x binary, y binary, w binary")


def newton_terms(blocks: DataFrame, beta: np.ndarray, p: int, products_of: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum over rows of w(σ − y)·x̃ and w·σ(1 − σ)·x̃x̃ᵀ, with x̃ = (1, x).

    Each task reduces its blocks with NumPy to one flat array of p + p² partial
    sums; a grouped sum by position adds the tasks' arrays, and only the p + p²
    totals reach the driver.
    """
    coef = beta.copy()
    first, second = np.triu_indices(products_of, 1)
    kept = np.r_[1 : products_of + 1, products_of + len(first) + 1 : p]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = np.zeros(p)
        h = np.zeros((p, p))
        for b in batches:
            for flags, bits, x, y, w in zip(*(c.to_pylist() for c in b.columns)):
                flags, y, w = np.frombuffer(flags, bool), np.frombuffer(y), np.frombuffer(w)
                xt = np.ones((len(y), p))
                xt[:, kept[flags]] = np.frombuffer(bits, np.uint8).reshape(len(y), -1)
                xt[:, kept[~flags]] = np.frombuffer(x).reshape(len(y), -1)
                xt[:, products_of + 1 : products_of + len(first) + 1] = xt[:, first + 1] * xt[:, second + 1]
                s = 1.0 / (1.0 + np.exp(-(xt @ coef)))
                g += xt.T @ (w * (s - y))
                h += (xt * (w * s * (1.0 - s))[:, None]).T @ xt
        flat = np.concatenate([g, h.ravel()])
        yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat)], ["pos", "v"])

    parts = blocks.mapInArrow(partial, "pos long, v double")
    totals = parts.groupBy("pos").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(p + p * p)
    for r in totals:
        flat[r.pos] = r.v
    return flat[:p], flat[p:].reshape(p, p)


class LinearScoreModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Scores rows with fixed logistic weights; adds `score` and `prediction`."""

    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> features", TypeConverters.toString)
    state = Param(Params._dummy(), "state", "weights and intercept as JSON", TypeConverters.toString)
    productsOf = Param(Params._dummy(), "productsOf", "number of leading features followed by all their pairwise products, or 0",
                       TypeConverters.toInt)

    def __init__(self, featuresCol: str = features.FEATURES, coefficients: Sequence[float] = (), intercept: float = 0.0,
                 productsOf: int = 0):
        super().__init__()
        self._set(featuresCol=featuresCol, productsOf=productsOf,
                  state=json.dumps({"coefficients": list(coefficients), "intercept": float(intercept)}))

    @property
    def coefficients(self) -> list[float]:
        return json.loads(self.getOrDefault(self.state))["coefficients"]

    @property
    def intercept(self) -> float:
        return json.loads(self.getOrDefault(self.state))["intercept"]

    def _transform(self, df: DataFrame) -> DataFrame:
        weights, intercept, products_of = self.coefficients, self.intercept, self.getOrDefault(self.productsOf)

        def margins(x: pa.Array) -> pa.Array:
            if not len(x):
                return pa.array([], pa.float64())
            return pa.array(linear_margins(np.ascontiguousarray(flat_features(x).T), weights, intercept, products_of))

        if products_of and features.FACTORS in df.columns:
            s = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.arrow_udf(margins, "double")(features.FACTORS)))
        else:
            s = linear_score(F.col(self.getOrDefault(self.featuresCol)), weights, intercept)
        return df.withColumn(SCORE, s).withColumn(PREDICTION, (F.col(SCORE) > 0.5).cast("int"))


def gbt_classifier(max_iter: int = 200, max_depth: int = 6, step_size: float = 0.1, max_bins: int = 255,
                   subsampling_rate: float = 1.0, min_instances: int = 1, seed: int = schema.SEED) -> BoostedTrees:
    """Boosted trees on the assembled features."""
    return BoostedTrees(
        labelCol=schema.LABEL, maxIter=max_iter, maxDepth=max_depth, stepSize=step_size, maxBins=max_bins,
        subsamplingRate=subsampling_rate, minInstances=min_instances, seed=seed,
    )


def model_chain(
    kind: str,
    spec: schema.FeatureSpec = schema.FeatureSpec(),
    options: schema.ChainOptions | None = None,
    max_iter: int | None = None,
    weight_col: str = "",
    gbt: dict | None = None,
) -> Pipeline:
    """Feature chain ending in a classifier: 'logistic_regression' or 'tree'."""
    if kind == "logistic_regression":
        opts = options or schema.ChainOptions.linear(interactions=False)
        clf = [PenalizedLogisticRegression(labelCol=spec.label, weightCol=weight_col, maxIter=max_iter or 1000,
                                           productsOf=len(spec.numeric) if opts.interactions else 0)]
    elif kind == "tree":
        opts = options or schema.ChainOptions.tree()
        g = dict(gbt or {})
        if max_iter:
            g["max_iter"] = max_iter
        clf = [gbt_classifier(**g)]
    else:
        raise ValueError(f"unknown model family {kind!r}")
    return Pipeline(stages=features.feature_stages(spec, opts) + clf)


def classifier_of(model: PipelineModel):
    for stage in model.stages:
        if isinstance(stage, LinearScoreModel):
            return stage
    for stage in model.stages:
        if hasattr(stage, "featureImportances"):
            return stage
        if isinstance(stage, PipelineModel):
            return classifier_of(stage)
    raise ValueError("no classifier in the chain")


def balanced_weight(df: DataFrame, label_col: str = schema.LABEL) -> Column:
    """Row weight n / (2 * rows of the row's class), from the class counts of df."""
    rows = df.groupBy(label_col).count().collect()
    n = sum(r["count"] for r in rows)
    w = F.lit(None).cast("double")
    for r in rows:
        w = F.when(F.col(label_col) == r[label_col], F.lit(n / (2.0 * r["count"]))).otherwise(w)
    return w


class AveragePrecisionEvaluator(Evaluator):
    """Exact average precision of `score` against the label, larger is better."""

    def __init__(self, labelCol: str = schema.LABEL, scoreCol: str = SCORE):
        super().__init__()
        self.labelCol, self.scoreCol = labelCol, scoreCol

    def _evaluate(self, dataset: DataFrame) -> float:
        curve = count_curve(dataset.withColumn("_g", F.lit(0)), ["_g"], self.scoreCol, self.labelCol)
        row = curve_summary(curve, ["_g"]).first()
        return 0.0 if row is None else float(row.average_precision)

    def isLargerBetter(self) -> bool:
        return True
