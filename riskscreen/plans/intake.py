"""Intake jobs: reading, cleaning and checking patient records and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.functions import text
from riskscreen.operators import cleaning, outcomes
from riskscreen.session import work_dir
from riskscreen.sources.tables import read_table


def geography(spark: SparkSession, data_dir: str) -> cleaning.Geography:
    return cleaning.Geography(read_table(spark, data_dir, "country_geo"))


def cleaned_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training records (the ingest output) as a lazy plan, labels checked."""
    raw = cleaning.normalize_columns(read_table(spark, data_dir, "patients", schema.PATIENTS_DDL))
    cleaning.check_labels(raw, schema.TARGET)
    return cleaning.clean_patients(raw, geography(spark, data_dir))


def ingest_patients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw patient table and write it, with violating rows also quarantined.

    Fails when the target is absent or any label is not 0 or 1. Returns the
    written table, read back, so later steps start from stored data.
    """
    out = out_dir or work_dir(spark, "ingest_patients")
    cleaned = cleaned_patients(spark, data_dir)
    cleaned.write.mode("overwrite").parquet(f"{out}/patients_clean")
    stored = spark.read.parquet(f"{out}/patients_clean")
    stored.where(F.size("violations") > 0).write.mode("overwrite").parquet(f"{out}/patients_quarantine")
    return stored


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each patient column name maps to its normalised name."""
    return cleaning.column_name_map(spark, read_table(spark, data_dir, "patients"))


def prepare_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier and integer label of every patient record."""
    return cleaning.prepare_label(read_table(spark, data_dir, "patients"))


def drop_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient records without the identifier column."""
    return cleaning.drop_identifier(read_table(spark, data_dir, "patients"))


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label and the role columns of the cleaned records."""
    return cleaning.select_by_role(cleaned_patients(spark, data_dir))


def validate_domain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Form-domain violations per record; violating records go to a quarantine table."""
    checked = cleaned_patients(spark, data_dir).select(schema.IDENTIFIER, "violations")
    out = out_dir or work_dir(spark, "validate_domain")
    checked.where(F.size("violations") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, positive and negative counts, failing on any label other than 0 or 1."""
    return cleaning.label_counts(read_table(spark, data_dir, "patients"), schema.TARGET)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value, with the table's column count."""
    df = read_table(spark, data_dir, "patients")
    n_columns = len(df.columns)
    counts = df.groupBy(F.col(schema.TARGET).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window spans one row per distinct label, so a single partition is fine.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "label", "n_rows", (F.col("n_rows") / total).alias("share"), F.lit(n_columns).cast("int").alias("n_columns")
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request key and the 24 scoring inputs in fixed order."""
    return cleaning.require_inputs(read_table(spark, data_dir, "screening_requests"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screening_requests")


def strip_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-pressure text with every space removed."""
    return _requests(spark, data_dir).select("request_id", text.strip_spaces("blood_pressure").alias("blood_pressure"))


def split_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systolic and diastolic values read from the blood-pressure text."""
    sys_bp, dia_bp = text.pair_parts(F.col("blood_pressure"))
    return _requests(spark, data_dir).select("request_id", sys_bp.alias("systolic_bp"), dia_bp.alias("diastolic_bp"))


def validate_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each blood-pressure text is exactly two integers around a slash."""
    return _requests(spark, data_dir).select(
        "request_id", "blood_pressure", text.pair_is_valid("blood_pressure").alias("bp_valid")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve numeric request fields as doubles."""
    req = _requests(spark, data_dir)
    names = [n for n in schema.NUMERIC_DOMAIN] + ["alcohol_consumption"]
    return req.select("request_id", *[text.parse_number(n).alias(n) for n in names])


def coerce_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six flag request fields as 0/1 integers."""
    req = _requests(spark, data_dir)
    return req.select(
        "request_id", *[text.parse_flag(F.col(n), req.schema[n].dataType).alias(n) for n in schema.REQUEST_BINARY]
    )


def coerce_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categorical request fields as text, exactly as sent."""
    req = _requests(spark, data_dir)
    return req.select("request_id", *[F.col(n).cast("string").alias(n) for n in schema.CATEGORICAL_FEATURES])


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continent and hemisphere looked up from each request's country."""
    return cleaning.geo_enrich(_requests(spark, data_dir), read_table(spark, data_dir, "country_geo"))


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request feed reduced to its first delivery per request_id."""
    return outcomes.dedupe_requests(_requests(spark, data_dir))


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and input: missing values and values that fail coercion."""
    deduped = outcomes.dedupe_requests(_requests(spark, data_dir))
    return cleaning.quality_report(deduped, geography(spark, data_dir))


# Reference SQL for the intake jobs, over views named like the tables.
NUMBER_SQL = "regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"


def _number_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN {NUMBER_SQL.format(c=c)} AND NOT isinf({v}) THEN {v} END)"


def _flag_sql(c: str) -> str:
    t = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return f"(CASE WHEN {t} IN ('1','true','t','yes','y') THEN 1 WHEN {t} IN ('0','false','f','no','n') THEN 0 END)"


STRIP_SPACES_SQL = "SELECT request_id, replace(blood_pressure, ' ', '') AS blood_pressure FROM screening_requests"

VALIDATE_PAIR_SQL = """
SELECT request_id, blood_pressure,
       coalesce(regexp_matches(replace(blood_pressure, ' ', ''), '^[+-]?[0-9]+/[+-]?[0-9]+$'), false) AS bp_valid
FROM screening_requests
"""

SPLIT_PAIR_SQL = f"""
WITH p AS (
  SELECT request_id, string_split(regexp_replace(blood_pressure, '^\\s+|\\s+$', '', 'g'), '/') AS parts
  FROM screening_requests
), v AS (
  SELECT request_id, {_number_sql("parts[1]")} AS a, {_number_sql("parts[2]")} AS b FROM p
)
SELECT request_id, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS systolic_bp,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS diastolic_bp
FROM v
"""

COERCE_NUMERIC_SQL = "SELECT request_id, " + ", ".join(
    f"{_number_sql(n)} AS {n}" for n in [*schema.NUMERIC_DOMAIN, "alcohol_consumption"]
) + " FROM screening_requests"

COERCE_BINARY_SQL = "SELECT request_id, " + ", ".join(
    f"{_flag_sql(n)}::INTEGER AS {n}" for n in schema.REQUEST_BINARY
) + " FROM screening_requests"

COERCE_CATEGORICAL_SQL = "SELECT request_id, sex, diet, country, continent, hemisphere FROM screening_requests"

GEO_ENRICH_SQL = """
SELECT r.request_id, r.country, coalesce(g.continent, 'Asia') AS continent,
       coalesce(g.hemisphere, 'Northern Hemisphere') AS hemisphere
FROM screening_requests r LEFT JOIN country_geo g ON g.country = r.country
"""

DEDUPE_REQUESTS_SQL = """
SELECT * FROM screening_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
"""

REQUIRE_COLUMNS_SQL = "SELECT request_id, " + ", ".join(schema.SCORING_INPUTS) + " FROM screening_requests"

DROP_IDENTIFIER_SQL = "SELECT * EXCLUDE (patient_id) FROM patients"

PREPARE_LABEL_SQL = "SELECT patient_id, CAST(heart_attack_risk AS INTEGER) AS label FROM patients"

CLASS_DISTRIBUTION_SQL = """
SELECT CAST(heart_attack_risk AS INTEGER) AS label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share, 26 AS n_columns
FROM patients GROUP BY 1
"""

VALIDATE_LABELS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE heart_attack_risk = 1) AS n_positive,
       count(*) FILTER (WHERE heart_attack_risk = 0) AS n_negative
FROM patients
"""


def _quality_cells_sql() -> str:
    cells = []
    for n in schema.SCORING_INPUTS:
        if n in schema.REQUEST_NUMERIC:
            bad = f"{_number_sql(n)} IS NULL"
        elif n in schema.REQUEST_BINARY:
            bad = f"{_flag_sql(n)} IS NULL"
        elif n == schema.PAIR:
            bad = f"NOT coalesce(regexp_matches(replace({n}, ' ', ''), '^[+-]?[0-9]+/[+-]?[0-9]+$'), false)"
        elif n == "sex":
            bad = "sex NOT IN ('Male', 'Female')"
        elif n == "diet":
            bad = "diet NOT IN ('Average', 'Healthy', 'Unhealthy')"
        else:
            bad = f"{n} NOT IN (SELECT {n} FROM country_geo WHERE {n} IS NOT NULL)"
        cells.append(
            f"SELECT site_code, '{n}' AS field, {n} IS NULL AS is_null, {n} IS NOT NULL AND ({bad}) AS bad FROM d"
        )
    return "\nUNION ALL\n".join(cells)


REQUEST_QUALITY_REPORT_SQL = f"""
WITH d AS ({DEDUPE_REQUESTS_SQL}), cells AS (
{_quality_cells_sql()}
)
SELECT site_code, field, count(*) AS n_requests, count(*) FILTER (WHERE is_null) AS n_null,
       count(*) FILTER (WHERE bad) AS n_invalid
FROM cells GROUP BY site_code, field
"""


def _finite_sql(c: str) -> str:
    return f"(CASE WHEN isfinite({c}) THEN {c} END)"


_RAW_NUMERIC = [c for c in schema.NUMERIC_FEATURES if c not in schema.PAIR_PARTS]

# The cleaned patient records in SQL, as the `clean` view: finite numbers, flags
# truncated toward zero, the blood-pressure pair split into two numbers.
CLEANED_PATIENTS_SQL = f"""
WITH pv AS (
  SELECT *, {_number_sql("_parts[1]")} AS _a, {_number_sql("_parts[2]")} AS _b
  FROM (SELECT *, string_split(regexp_replace(blood_pressure, '^\\s+|\\s+$', '', 'g'), '/') AS _parts FROM patients)
), clean AS (
  SELECT patient_id,
         {", ".join(f"{_finite_sql(c)} AS {c}" for c in _RAW_NUMERIC)},
         CASE WHEN _a IS NOT NULL AND _b IS NOT NULL THEN _a END AS systolic_bp,
         CASE WHEN _a IS NOT NULL AND _b IS NOT NULL THEN _b END AS diastolic_bp,
         {", ".join(f"trunc({_finite_sql(c)})::DOUBLE AS {c}" for c in schema.BINARY_FEATURES)},
         {", ".join(schema.CATEGORICAL_FEATURES)},
         heart_attack_risk::INTEGER AS label,
         coalesce(regexp_matches(replace(blood_pressure, ' ', ''), '^[+-]?[0-9]+/[+-]?[0-9]+$'), false) AS bp_valid
  FROM pv
)
"""


_PAIR_SQL = [_number_sql(f"string_split(replace(blood_pressure, ' ', ''), '/')[{i}]") for i in (1, 2)]

# The first delivery of every request with its inputs typed as for scoring, as the `asked` view.
TYPED_REQUESTS_SQL = f"""
, first_sent AS ({DEDUPE_REQUESTS_SQL}), asked AS (
  SELECT request_id, received_at, patient_ref,
         {", ".join(f"{_number_sql(c)} AS {c}" for c in schema.REQUEST_NUMERIC)},
         {", ".join(f"{_flag_sql(c)}::DOUBLE AS {c}" for c in schema.REQUEST_BINARY)},
         {", ".join(f"CASE WHEN {_PAIR_SQL[0]} IS NOT NULL AND {_PAIR_SQL[1]} IS NOT NULL THEN {v} END AS {c}"
                    for c, v in zip(schema.PAIR_PARTS, _PAIR_SQL))},
         {", ".join(schema.CATEGORICAL_FEATURES)}
  FROM first_sent
)
"""


def _allowed_sql(c: str) -> str:
    if c == "sex":
        return "(" + ", ".join(f"'{v}'" for v in schema.SEX_VALUES) + ")"
    if c == "diet":
        return "(" + ", ".join(f"'{v}'" for v in schema.DIET_VALUES) + ")"
    return f"(SELECT {c} FROM country_geo WHERE {c} IS NOT NULL)"


def _patient_violation_sql(c: str) -> str:
    if c in schema.NUMERIC_DOMAIN:
        lo, hi = schema.NUMERIC_DOMAIN[c]
        return f"{c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})"
    if c in schema.BINARY_FEATURES:
        return f"{c} IS NOT NULL AND {c} NOT IN (0.0, 1.0)"
    if c == schema.PAIR:
        return "NOT bp_valid"
    return f"{c} IS NOT NULL AND {c} NOT IN {_allowed_sql(c)}"


def _request_violation_sql(c: str) -> str:
    if c in schema.REQUEST_NUMERIC:
        v = _number_sql(c)
        if c in schema.NUMERIC_DOMAIN:
            lo, hi = schema.NUMERIC_DOMAIN[c]
            return f"{c} IS NOT NULL AND coalesce(NOT ({v} BETWEEN {lo} AND {hi}), true)"
        if c in schema.BINARY_FEATURES:
            return f"{c} IS NOT NULL AND coalesce(NOT ({v} IN (0.0, 1.0)), true)"
        return f"{c} IS NOT NULL AND {v} IS NULL"
    if c in schema.REQUEST_BINARY:
        return f"{c} IS NOT NULL AND {_flag_sql(c)} IS NULL"
    if c == schema.PAIR:
        return f"NOT coalesce(regexp_matches(replace({c}, ' ', ''), '^[+-]?[0-9]+/[+-]?[0-9]+$'), false)"
    return f"{c} IS NOT NULL AND {c} NOT IN {_allowed_sql(c)}"


def _violations_sql(check) -> str:
    cases = ", ".join(f"CASE WHEN {check(c)} THEN '{c}' END" for c in schema.SCORING_INPUTS)
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


VALIDATE_DOMAIN_SQL = CLEANED_PATIENTS_SQL + f"""
SELECT patient_id, {_violations_sql(_patient_violation_sql)} AS violations FROM clean
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, received_at, site_code, {_violations_sql(_request_violation_sql)} AS violations
FROM screening_requests
"""
