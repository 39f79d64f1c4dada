"""Cleaning, typing and validating patient records and scoring requests.

All transforms are single projections of built-in expressions; checks that must
fail a job either raise from a small bounded query or stop the job from inside
the projection with raise_error, so no extra pass is needed where none is asked.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskscreen import schema
from riskscreen.functions import text
from riskscreen.sources.tables import collect_bounded

MAX_GEO_ROWS = 10_000


def normalize_name(name: str) -> str:
    """Trim, lower-case and turn each remaining space into an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by normalize_name, failing if two names collide."""
    seen: dict[str, str] = {}
    for name in df.columns:
        out = normalize_name(name)
        if out in seen:
            raise ValueError(f"columns {seen[out]!r} and {name!r} both normalise to {out!r}")
        seen[out] = name
    return df.toDF(*[normalize_name(c) for c in df.columns])


def column_name_map(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, input name and normalised name."""
    normalize_columns(df.limit(0))
    rows = [(i + 1, c, normalize_name(c)) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "position int, input_name string, output_name string")


def require(df: DataFrame, names: Iterable[str], what: str) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")


def label_problems(df: DataFrame, label_col: str) -> list[str]:
    """Distinct label values other than 0 and 1, in ascending order, with 'null' last."""
    v = F.col(label_col)
    bad = df.where(v.isNull() | ~v.cast("double").isin(0.0, 1.0))
    rows = bad.select(v.alias("v")).distinct().orderBy(F.col("v").asc_nulls_last()).collect()
    return ["null" if r.v is None else str(r.v) for r in rows]


def check_labels(df: DataFrame, label_col: str) -> None:
    """Fail, listing the distinct offending values, unless every label is 0 or 1."""
    if label_col not in df.columns:
        raise ValueError(f"target column {label_col!r} is absent")
    problems = label_problems(df, label_col)
    if problems:
        raise ValueError(f"labels must be 0 or 1; found: {', '.join(problems)}")


def label_counts(df: DataFrame, label_col: str) -> DataFrame:
    """Rows, positives and negatives after checking that labels are binary."""
    check_labels(df, label_col)
    y = F.col(label_col).cast("int")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == 1).alias("n_positive"),
        F.count_if(y == 0).alias("n_negative"),
    )


def integer_label(c: Column, name: str) -> Column:
    """The target as int; a null or non-integral value stops the job."""
    x = c.cast("double")
    bad = x.isNull() | F.isnan(x) | (x != F.floor(x))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{name} must be an integer, got "), F.coalesce(
        c.cast("string"), F.lit("null"))))).otherwise(x.cast("long").cast("int"))


def prepare_label(df: DataFrame, target: str = schema.TARGET, id_col: str = schema.IDENTIFIER) -> DataFrame:
    """Identifier and integer label, after normalising names; fails if the target is absent."""
    norm = normalize_columns(df)
    want = normalize_name(target)
    if want not in norm.columns:
        raise ValueError(f"target column {want!r} is absent")
    return norm.select(F.col(normalize_name(id_col)), integer_label(F.col(want), want).alias(schema.LABEL))


def drop_identifier(df: DataFrame, id_col: str = schema.IDENTIFIER) -> DataFrame:
    return df.drop(id_col) if id_col in df.columns else df


def select_by_role(df: DataFrame, spec: schema.FeatureSpec = schema.FeatureSpec()) -> DataFrame:
    """The label, then the role columns in role order; other columns are dropped."""
    cols = [spec.label, *spec.role_columns()]
    require(df, cols, "role selection")
    return df.select(*cols)


def require_inputs(df: DataFrame, inputs: Sequence[str] = schema.SCORING_INPUTS, key: str = "request_id") -> DataFrame:
    """The key and the scoring inputs in fixed order; fails naming the sorted missing ones."""
    require(df, inputs, "scoring input")
    return df.select(*([key] if key in df.columns else []), *inputs)


class Geography:
    """Allowed geography values and the country lookup, from a bounded dimension."""

    def __init__(self, geo: DataFrame, max_rows: int = MAX_GEO_ROWS):
        rows = collect_bounded(geo.select("country", "continent", "hemisphere"), max_rows, "geography dimension")
        self.by_country = {r.country: (r.continent, r.hemisphere) for r in rows if r.country is not None}
        self.countries = sorted(self.by_country)
        self.continents = sorted({r.continent for r in rows if r.continent is not None})
        self.hemispheres = sorted({r.hemisphere for r in rows if r.hemisphere is not None})

    def _lookup(self, country: Column, i: int, default: str) -> Column:
        pairs = []
        for k in self.countries:
            pairs += [F.lit(k), F.lit(self.by_country[k][i])]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        return F.coalesce(F.try_element_at(table, country), F.lit(default))

    def continent(self, country: Column) -> Column:
        return self._lookup(country, 0, schema.DEFAULT_CONTINENT)

    def hemisphere(self, country: Column) -> Column:
        return self._lookup(country, 1, schema.DEFAULT_HEMISPHERE)

    def allowed(self) -> dict[str, Sequence[str]]:
        return {
            "sex": schema.SEX_VALUES,
            "diet": schema.DIET_VALUES,
            "country": self.countries,
            "continent": self.continents,
            "hemisphere": self.hemispheres,
        }


def geo_enrich(requests: DataFrame, geo: DataFrame) -> DataFrame:
    """Continent and hemisphere joined on the request's country, with the default for unknowns.

    geo has one row per country.
    """
    places = geo.select("country", F.col("continent").alias("_continent"), F.col("hemisphere").alias("_hemisphere"))
    return requests.select("request_id", "country").join(places, "country", "left").select(
        "request_id",
        "country",
        F.coalesce("_continent", F.lit(schema.DEFAULT_CONTINENT)).alias("continent"),
        F.coalesce("_hemisphere", F.lit(schema.DEFAULT_HEMISPHERE)).alias("hemisphere"),
    )


def _domain_violation(name: str, value: Column, allowed: dict[str, Sequence[str]]) -> Column | None:
    """True when a cleaned value breaks the form domain; null never does."""
    if name in schema.NUMERIC_DOMAIN:
        lo, hi = schema.NUMERIC_DOMAIN[name]
        return value.isNotNull() & ~value.between(lo, hi)
    if name in schema.BINARY_FEATURES:
        return value.isNotNull() & ~value.cast("double").isin(0.0, 1.0)
    if name in allowed:
        return value.isNotNull() & ~value.isin(*allowed[name])
    return None


def violations_list(flags: Sequence[tuple[str, Column]]) -> Column:
    """Names whose flag is true, in the given order; an empty list when none."""
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(f, F.lit(n)) for n, f in flags]))


def clean_patients(raw: DataFrame, geo: Geography, target: str = schema.TARGET) -> DataFrame:
    """Typed and cleaned training records with their form-domain violations.

    Names are normalised; NaN and infinities become null; flags are truncated
    toward zero; blood pressure is split into two numbers; categoricals pass as
    they are. `violations` lists columns that break the form domain, in input
    column order, with blood_pressure listed when its raw text is not a valid pair.
    """
    df = normalize_columns(raw)
    target = normalize_name(target)
    require(df, [target], "patient table")
    allowed = geo.allowed()
    cleaned: dict[str, Column] = {}
    flags: list[tuple[str, Column]] = []
    for name in df.columns:
        c = F.col(name)
        if name == schema.PAIR:
            sys_bp, dia_bp = text.pair_parts(c)
            cleaned[schema.PAIR_PARTS[0]] = sys_bp
            cleaned[schema.PAIR_PARTS[1]] = dia_bp
            flags.append((name, ~text.pair_is_valid(c)))
            continue
        if name in schema.BINARY_FEATURES:
            is_text = isinstance(df.schema[name].dataType, StringType)
            value = text.parse_flag(c).cast("double") if is_text else text.truncate_flag(c)
        elif name in schema.NUMERIC_DOMAIN:
            is_text = isinstance(df.schema[name].dataType, StringType)
            value = text.parse_number(c) if is_text else text.finite_or_null(c)
        else:
            value = c
        cleaned[name] = value
        v = _domain_violation(name, value, allowed)
        if v is not None:
            flags.append((name, v))
    out = [
        F.col(schema.IDENTIFIER) if schema.IDENTIFIER in df.columns else F.lit(None).cast("string").alias(schema.IDENTIFIER),
        *[cleaned[n].alias(n) for n in schema.NUMERIC_FEATURES if n in cleaned],
        *[cleaned[n].cast("double").alias(n) for n in schema.BINARY_FEATURES if n in cleaned],
        *[cleaned[n].alias(n) for n in schema.CATEGORICAL_FEATURES if n in cleaned],
        F.col(target).cast("int").alias(schema.LABEL),
        violations_list(flags).alias("violations"),
    ]
    return df.select(*out)


PASS_THROUGH = ("request_id", "received_at", "submitted_at", "site_code")


def coerce_requests(requests: DataFrame, keep: Sequence[str] = PASS_THROUGH) -> DataFrame:
    """Scoring inputs typed from text: numbers, flags, categoricals and the pair.

    Unreadable values become null; the model imputes them. The `keep` columns
    (by default the request key and arrival columns) pass through when present.
    """
    require(requests, schema.SCORING_INPUTS, "scoring input")
    keep = [c for c in keep if c in requests.columns]
    sys_bp, dia_bp = text.pair_parts(text.strip_spaces("blood_pressure"))
    return requests.select(
        *keep,
        *[text.parse_number(n).alias(n) for n in schema.REQUEST_NUMERIC],
        *[text.parse_flag(F.col(n), requests.schema[n].dataType).alias(n) for n in schema.REQUEST_BINARY],
        *[F.col(n).cast("string").alias(n) for n in schema.CATEGORICAL_FEATURES],
        sys_bp.alias(schema.PAIR_PARTS[0]),
        dia_bp.alias(schema.PAIR_PARTS[1]),
    )


def request_checks(requests: DataFrame, geo: Geography) -> list[tuple[str, Column, Column, Column]]:
    """Per scoring input, in column order: (name, is null, fails coercion, breaks the domain)."""
    allowed = geo.allowed()
    checks = []
    for name in [c for c in requests.columns if c in schema.SCORING_INPUTS]:
        raw = F.col(name)
        is_null = raw.isNull()
        if name in schema.REQUEST_NUMERIC:
            value = text.parse_number(raw)
            invalid = raw.isNotNull() & value.isNull()
            domain = _domain_violation(name, value, allowed)
        elif name in schema.REQUEST_BINARY:
            value = text.parse_flag(raw, requests.schema[name].dataType)
            invalid = raw.isNotNull() & value.isNull()
            domain = _domain_violation(name, value, allowed)
        elif name == schema.PAIR:
            invalid = raw.isNotNull() & ~text.pair_is_valid(raw)
            domain = ~text.pair_is_valid(raw)
        else:
            invalid = raw.isNotNull() & ~raw.cast("string").isin(*allowed[name])
            domain = invalid
        checks.append((name, is_null, invalid, domain if domain is not None else F.lit(False)))
    return checks


def request_violations(requests: DataFrame, geo: Geography) -> Column:
    """Inputs that fail coercion or break the domain after it, in column order."""
    return violations_list([(n, inv | dom) for n, _, inv, dom in request_checks(requests, geo)])


def quality_report(requests: DataFrame, geo: Geography) -> DataFrame:
    """Per site and input: requests, null values and values that fail coercion.

    One grouped aggregate with two counters per input (partial aggregation keeps
    the hot site cheap), then an unpivot to one row per site and input.
    """
    checks = request_checks(requests, geo)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (_, is_null, invalid, _) in enumerate(checks):
        aggs += [F.count_if(is_null).alias(f"_null_{i}"), F.count_if(invalid).alias(f"_bad_{i}")]
    per_site = requests.groupBy("site_code").agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("field"), F.col(f"_null_{i}").alias("n_null"), F.col(f"_bad_{i}").alias("n_invalid"))
            for i, (n, *_) in enumerate(checks)
        ]
    )
    return per_site.select("site_code", F.col("_n").alias("n_requests"), F.explode(cells).alias("_c")).select(
        "site_code", "_c.field", "n_requests", "_c.n_null", "_c.n_invalid"
    )
