"""Fitted feature transforms as Spark ML stages.

Each stage is an Estimator whose fit is one aggregate over the training rows and
whose Model is one projection over any rows, so `Pipeline` and cross-validation
refit them per fold and a saved `PipelineModel` reloads them. Fitted state is
small (one value per column, or one per category, with a checked bound) and is
kept as JSON in a Param.

Feature order: scaled numerics, optional pairwise products, mode-imputed flags,
one-hot slots, then the smoothed country rate. The assembled `features` column
is array<double> (readable in SQL); `features_vec` is the same as a vector for
the classifier. A chain with products adds `features_without_products`, from which
the logistic model multiplies them itself, many rows at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.functions import text
from riskscreen.operators.ordered import descending_running_totals, sorted_rank
from riskscreen.session import materialize
from riskscreen.sources.tables import collect_bounded

ONEHOT = "onehot"
PRODUCTS = "products"
COUNTRY_RATE = "country_risk"
FEATURES = "features"
FEATURES_VEC = "features_vec"
FACTORS = "features_without_products"


class _HasCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)
    state = Param(Params._dummy(), "state", "fitted values as JSON", TypeConverters.toString)

    def _cols(self) -> list[str]:
        return list(self.getOrDefault(self.inputCols))

    def _state(self):
        return json.loads(self.getOrDefault(self.state))


def _replace(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """One projection that replaces or appends the given columns."""
    kept = [F.col(c) if c not in new else new[c].alias(c) for c in df.columns]
    return df.select(*kept, *[v.alias(k) for k, v in new.items() if k not in df.columns])


def _checked(value: Column, name: str, what: str) -> Column:
    """Stop the job when a fitted value is undefined (no non-null training value)."""
    return F.when(value.isNull(), F.raise_error(F.lit(f"{what}: column {name} has no non-null value"))).otherwise(value)


def ranked_medians(df: DataFrame, cols: Sequence[str], n_buckets: int = 32) -> DataFrame:
    """Exact median of each column's non-null values: feature, median. All-null columns have no row.

    Approximate quantiles on both sides of the middle are found first. Values beyond them
    count as the nearer one, which leaves the middle values where they are, so that only about
    a fiftieth of the values is told apart. These are counted by a partial aggregate and ranked by
    bucketed running totals in ascending order, and the value at the middle rank
    (or the mean of the two middle values) is picked with a conditional minimum.
    """
    number = {c: F.col(c).cast("double") for c in cols}
    near = df.agg(*[F.percentile_approx(v, [0.49, 0.51], 1_000).alias(c) for c, v in number.items()]).first()

    def clipped(c: str) -> Column:
        low, high = near[c] or (None, None)
        return F.when(number[c] < low, F.lit(low)).when(number[c] > high, F.lit(high)).otherwise(number[c])

    cells = F.array(*[F.struct(F.lit(c).alias("feature"), clipped(c).alias("value")) for c in cols])
    values = df.select(F.explode(cells).alias("_c")).select("_c.feature", "_c.value").where(F.col("value").isNotNull())
    counts = materialize(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = descending_running_totals(
        counts.withColumn("_desc", -F.col("value")), ["feature"], "_desc", ["n"], ["at_most"], n_buckets
    )
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    picked = ranked.join(totals, "feature").groupBy("feature").agg(
        F.min(F.when(F.col("at_most") >= lower_rank, F.col("value"))).alias("_lo"),
        F.min(F.when(F.col("at_most") >= upper_rank, F.col("value"))).alias("_hi"),
    )
    return picked.select("feature", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


class PairSplitter(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Splits a 'systolic/diastolic' text into two doubles and drops it; no-op if absent."""

    inputCol = Param(Params._dummy(), "inputCol", "pair column", TypeConverters.toString)

    def __init__(self, inputCol: str = schema.PAIR):
        super().__init__()
        self._set(inputCol=inputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        src = self.getOrDefault(self.inputCol)
        if src not in df.columns:
            return df
        a, b = text.pair_parts(text.strip_spaces(src))
        return _replace(df.drop(src), {schema.PAIR_PARTS[0]: a, schema.PAIR_PARTS[1]: b})


class MedianImputer(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with each column's training median.

    Exact by default: the middle value, or the mean of the two middle values.
    With `relativeError` > 0 the median is an approximate quantile whose rank is
    within relativeError * n of the middle, for very large training tables.
    """

    relativeError = Param(Params._dummy(), "relativeError", "0 for exact", TypeConverters.toFloat)

    def __init__(self, inputCols: Sequence[str] = (), relativeError: float = 0.0):
        super().__init__()
        self._set(inputCols=list(inputCols), relativeError=relativeError)

    def medians_frame(self, df: DataFrame) -> DataFrame:
        """One row per column: feature, median (fails on an all-null column)."""
        err = self.getOrDefault(self.relativeError)
        cols = self._cols()
        if err > 0:
            row = df.agg(*[F.percentile_approx(F.col(c), 0.5, int(round(1 / err))).cast("double").alias(c)
                           for c in cols])
            cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("m")) for c in cols])
            found = row.select(F.explode(cells).alias("_c")).select("_c.feature", F.col("_c.m").alias("median"))
        else:
            found = ranked_medians(df, cols)
        names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, _pos int")
        out = names.join(found, "feature", "left").orderBy("_pos")
        missing = F.raise_error(F.concat(F.lit("median: column "), F.col("feature"), F.lit(" has no non-null value")))
        return out.select("feature", F.when(F.col("median").isNull(), missing).otherwise(F.col("median")).alias("median"))

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        values = {r.feature: r.median for r in self.medians_frame(df).collect()}
        return MedianImputerModel(self._cols(), values)


class MedianImputerModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: Sequence[str] = (), values: dict | None = None):
        super().__init__()
        self._set(inputCols=list(inputCols), state=json.dumps(values or {}))

    def _transform(self, df: DataFrame) -> DataFrame:
        values = self._state()
        return _replace(df, {c: F.coalesce(F.col(c).cast("double"), F.lit(values[c])) for c in self._cols()})


class ModeImputer(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with each column's most frequent training value, ties to the smallest."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def modes_frame(self, df: DataFrame) -> DataFrame:
        """One row per column: feature, mode (fails on an all-null column).

        Values are counted per (feature, value); the winner per feature is the
        largest (count, -value), a partial maximum, so ties go to the smallest
        value and no task holds a column's distinct values at once.
        """
        cols = self._cols()
        cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        values = df.select(F.explode(cells).alias("_c")).select("_c.feature", "_c.value").where(F.col("value").isNotNull())
        counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("feature").agg(F.max(F.struct("n", (-F.col("value")).alias("neg"))).alias("_best"))
        found = best.select("feature", (-F.col("_best.neg")).alias("mode"))
        names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, _pos int")
        out = names.join(found, "feature", "left").orderBy("_pos")
        missing = F.raise_error(F.concat(F.lit("mode: column "), F.col("feature"), F.lit(" has no non-null value")))
        return out.select("feature", F.when(F.col("mode").isNull(), missing).otherwise(F.col("mode")).alias("mode"))

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        return ModeImputerModel(self._cols(), {r.feature: r.mode for r in self.modes_frame(df).collect()})


class ModeImputerModel(MedianImputerModel):
    pass


class StandardScaler(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / scale with the population standard deviation, 1 for a constant column."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def stats_frame(self, df: DataFrame) -> DataFrame:
        cols = self._cols()
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c)).alias(f"{c}__mean"), F.stddev_pop(F.col(c)).alias(f"{c}__std")]
            # merging partial deviations leaves rounding noise, so a constant column shows by its range
            aggs.append((F.min(F.col(c)) == F.max(F.col(c))).alias(f"{c}__constant"))
        row = df.agg(*aggs)
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    _checked(F.col(f"{c}__mean"), c, "mean").alias("mean"),
                    F.when(F.col(f"{c}__constant"), F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("scale"),
                )
                for c in cols
            ]
        )
        return row.select(F.explode(cells).alias("_c")).select("_c.*")

    def _fit(self, df: DataFrame) -> "StandardScalerModel":
        stats = {r.feature: [r.mean, r.scale] for r in self.stats_frame(df).collect()}
        return StandardScalerModel(self._cols(), stats)


class StandardScalerModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: Sequence[str] = (), stats: dict | None = None):
        super().__init__()
        self._set(inputCols=list(inputCols), state=json.dumps(stats or {}))

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self._state()
        return _replace(
            df, {c: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in self._cols()}
        )


def category_sort_key(v):
    """Categories sort by code point with null last."""
    return (v is None, v or "")


class OneHotEncoder(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 slot per training category of each column, into one array column.

    Categories are compared exactly and sorted by code point with null last; an
    unseen value sets no slot. With dropFirst the first category gets no slot.
    """

    dropFirst = Param(Params._dummy(), "dropFirst", "drop the first category", TypeConverters.toBoolean)
    outputCol = Param(Params._dummy(), "outputCol", "output array column", TypeConverters.toString)
    maxCategories = Param(Params._dummy(), "maxCategories", "bound per column", TypeConverters.toInt)

    def __init__(self, inputCols: Sequence[str] = (), dropFirst: bool = True, outputCol: str = ONEHOT,
                 maxCategories: int = 10_000):
        super().__init__()
        self._set(inputCols=list(inputCols), dropFirst=dropFirst, outputCol=outputCol, maxCategories=maxCategories)

    def categories_frame(self, df: DataFrame) -> DataFrame:
        """Distinct (feature, category) pairs of the training rows."""
        pairs = F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in self._cols()]
        )
        return df.select(F.explode(pairs).alias("_p")).select("_p.*").distinct()

    def slots_frame(self, df: DataFrame) -> DataFrame:
        """(feature, category, slot) as a Spark plan: rank by code point, null last."""
        ranked = sorted_rank(self.categories_frame(df), ["feature"], "category")
        ranked = ranked.select("feature", "category", (F.col("rank") - 1).cast("int").alias("slot"))
        if self.getOrDefault(self.dropFirst):
            ranked = ranked.where(F.col("slot") > 0).withColumn("slot", (F.col("slot") - 1).cast("int"))
        return ranked

    def _fit(self, df: DataFrame) -> "OneHotEncoderModel":
        limit = self.getOrDefault(self.maxCategories) * max(1, len(self._cols()))
        rows = collect_bounded(self.categories_frame(df), limit, "categories")
        cats = {c: [] for c in self._cols()}
        for r in rows:
            cats[r.feature].append(r.category)
        for c in cats:
            cats[c] = sorted(cats[c], key=category_sort_key)
            if len(cats[c]) > self.getOrDefault(self.maxCategories):
                raise ValueError(f"column {c} has more than {self.getOrDefault(self.maxCategories)} categories")
            if self.getOrDefault(self.dropFirst):
                cats[c] = cats[c][1:]
        return OneHotEncoderModel(self._cols(), cats, self.getOrDefault(self.outputCol))


class OneHotEncoderModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    outputCol = Param(Params._dummy(), "outputCol", "output array column", TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str] = (), categories: dict | None = None, outputCol: str = ONEHOT):
        super().__init__()
        self._set(inputCols=list(inputCols), state=json.dumps(categories or {}), outputCol=outputCol)

    def slot_exprs(self) -> list[Column]:
        cats = self._state()
        out = []
        for c in self._cols():
            v = F.col(c).cast("string")
            for cat in cats[c]:
                hit = v.isNull() if cat is None else v.eqNullSafe(F.lit(cat))
                out.append(hit.cast("double"))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        slots = self.slot_exprs()
        arr = F.array(*slots) if slots else F.array().cast("array<double>")
        return _replace(df, {self.getOrDefault(self.outputCol): arr})


class TargetEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Smoothed positive rate per category: (positives + m * prior) / (rows + m).

    prior is the mean label over all fit rows (null categories included); null or
    unseen categories encode as the prior. Fitted in-sample, not cross-fitted.
    """

    inputCol = Param(Params._dummy(), "inputCol", "category column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "rate column", TypeConverters.toString)
    smoothing = Param(Params._dummy(), "smoothing", "prior weight m", TypeConverters.toFloat)
    maxCategories = Param(Params._dummy(), "maxCategories", "bound on categories", TypeConverters.toInt)

    def __init__(self, inputCol: str = "country", labelCol: str = schema.LABEL, outputCol: str = COUNTRY_RATE,
                 smoothing: float = 20.0, maxCategories: int = 10_000):
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol, outputCol=outputCol, smoothing=smoothing,
                  maxCategories=maxCategories)

    def rates_frame(self, df: DataFrame) -> DataFrame:
        """country, n_rows, n_positive, rate per non-null category, plus the null row holding the prior."""
        c, y, m = self.getOrDefault(self.inputCol), self.getOrDefault(self.labelCol), self.getOrDefault(self.smoothing)
        if y not in df.columns:
            raise ValueError("target encoding needs the label column")
        label = F.col(y).cast("double")
        counts = F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(label), F.lit(0.0)).cast("long").alias("n_positive")
        total = df.agg(*counts).first()
        prior = total.n_positive / total.n_rows if total.n_rows else None
        rate = (F.col("n_positive") + m * F.lit(prior)) / (F.col("n_rows") + m)
        rated = df.groupBy(F.col(c).cast("string").alias(c)).agg(*counts).where(F.col(c).isNotNull())
        whole = df.sparkSession.createDataFrame([(None, *total, prior)], f"`{c}` string, n_rows long, n_positive long, rate double")
        return rated.withColumn("rate", rate).unionByName(whole)

    def _fit(self, df: DataFrame) -> "TargetEncoderModel":
        c = self.getOrDefault(self.inputCol)
        limit = self.getOrDefault(self.maxCategories) + 1
        rows = collect_bounded(self.rates_frame(df), limit, f"categories of {c}")
        rates = {r[c]: r.rate for r in rows if r[c] is not None}
        prior = next(r.rate for r in rows if r[c] is None)
        return TargetEncoderModel(c, self.getOrDefault(self.outputCol), rates, prior)


class TargetEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCol = Param(Params._dummy(), "inputCol", "category column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "rate column", TypeConverters.toString)
    state = Param(Params._dummy(), "state", "fitted rates as JSON", TypeConverters.toString)

    def __init__(self, inputCol: str = "country", outputCol: str = COUNTRY_RATE, rates: dict | None = None,
                 prior: float = 0.0):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, state=json.dumps({"rates": rates or {}, "prior": prior}))

    def encode(self, col: Column) -> Column:
        st = json.loads(self.getOrDefault(self.state))
        pairs = []
        for k in sorted(st["rates"]):
            pairs += [F.lit(k), F.lit(float(st["rates"][k]))]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        return F.coalesce(F.try_element_at(table, col.cast("string")), F.lit(float(st["prior"])))

    def _transform(self, df: DataFrame) -> DataFrame:
        src = F.col(self.getOrDefault(self.inputCol))
        return _replace(df, {self.getOrDefault(self.outputCol): self.encode(src)})


class PairwiseProducts(Transformer, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """x_i * x_j for i < j over the input columns, as one array column (no squares)."""

    outputCol = Param(Params._dummy(), "outputCol", "output array column", TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str] = (), outputCol: str = PRODUCTS):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self._cols()

        def products(v: Column) -> Column:
            later = lambda i: F.slice(v, i + 2, len(cols))
            return F.flatten(F.transform(v, lambda a, i: F.transform(later(i), lambda b: a * b)))

        # One short expression over an array: written out, the products make a method too long for the JVM to compile.
        whole = F.array(F.array(*[F.col(c).cast("double") for c in cols]))
        arr = F.get(F.transform(whole, products), 0) if cols else F.array().cast("array<double>")
        return _replace(df, {self.getOrDefault(self.outputCol): arr})


class FeatureAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenates numerics, products, flags, one-hot slots and the rate in that order."""

    numericCols = Param(Params._dummy(), "numericCols", "scaled numerics", TypeConverters.toListString)
    binaryCols = Param(Params._dummy(), "binaryCols", "imputed flags", TypeConverters.toListString)
    arrayCols = Param(Params._dummy(), "arrayCols", "array parts in order", TypeConverters.toListString)
    tailCols = Param(Params._dummy(), "tailCols", "scalar columns at the end", TypeConverters.toListString)

    def __init__(self, numericCols=(), productsCol: str | None = None, binaryCols=(), onehotCol: str | None = ONEHOT,
                 tailCols=()):
        super().__init__()
        arrays = [productsCol or "", onehotCol or ""]
        self._set(numericCols=list(numericCols), binaryCols=list(binaryCols), arrayCols=arrays,
                  tailCols=list(tailCols))

    def _transform(self, df: DataFrame) -> DataFrame:
        products, onehot = self.getOrDefault(self.arrayCols)
        parts = [F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.numericCols)])]
        if products:
            parts.append(F.col(products))
        parts.append(F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.binaryCols)]))
        if onehot:
            parts.append(F.col(onehot))
        tail = self.getOrDefault(self.tailCols)
        if tail:
            parts.append(F.array(*[F.col(c).cast("double") for c in tail]))
        new = {FEATURES: F.concat(*parts)}
        if products:
            new[FACTORS] = F.concat(parts[0], *parts[2:])
        out = _replace(df, new)
        return out.withColumn(FEATURES_VEC, array_to_vector(F.col(FEATURES)))


def inputs_of_features(stages: Sequence) -> list[str]:
    """The column from which each feature of a fitted chain comes, in order and without the products."""
    source: dict[str, list[str]] = {}
    for stage in stages:
        if isinstance(stage, OneHotEncoderModel):
            categories = stage._state()
            source[stage.getOrDefault(stage.outputCol)] = [c for c in stage._cols() for _ in categories[c]]
        elif isinstance(stage, TargetEncoderModel):
            source[stage.getOrDefault(stage.outputCol)] = [stage.getOrDefault(stage.inputCol)]
        elif isinstance(stage, FeatureAssembler):
            numeric, binary, tail = (stage.getOrDefault(p) for p in (stage.numericCols, stage.binaryCols, stage.tailCols))
            parts = [*numeric, *binary, stage.getOrDefault(stage.arrayCols)[1], *tail]
            return [c for part in parts if part for c in source.get(part, [part])]
    raise ValueError("no assembled features in the chain")


def feature_stages(
    spec: schema.FeatureSpec = schema.FeatureSpec(), options: schema.ChainOptions = schema.ChainOptions()
) -> list:
    """The unfitted stages of the feature chain for the given roles and options."""
    categorical = [c for c in spec.categorical if not (options.use_target_encoding and c == spec.target_encoded)]
    if options.use_target_encoding and options.keep_country_onehot:
        categorical = list(spec.categorical)
    stages: list = [
        PairSplitter(schema.PAIR),
        MedianImputer(spec.numeric),
        StandardScaler(spec.numeric),
        ModeImputer(spec.binary),
        OneHotEncoder(categorical, dropFirst=options.drop_first, maxCategories=options.max_categories),
    ]
    tail = []
    if options.use_target_encoding:
        stages.append(TargetEncoder(spec.target_encoded, spec.label, COUNTRY_RATE, options.smoothing,
                                    options.max_categories))
        tail = [COUNTRY_RATE]
    if options.interactions:
        stages.append(PairwiseProducts(spec.numeric, PRODUCTS))
    stages.append(
        FeatureAssembler(spec.numeric, PRODUCTS if options.interactions else None, spec.binary, ONEHOT, tail)
    )
    return stages
