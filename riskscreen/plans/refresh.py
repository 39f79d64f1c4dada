"""The training table extended by the model's own use.

Screening requests whose outcome has since been observed become labelled records beside the
cleaned patient records, so that the next refit learns from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import schema
from riskscreen.operators import cleaning, outcomes
from riskscreen.plans.intake import CLEANED_PATIENTS_SQL, TYPED_REQUESTS_SQL, cleaned_patients
from riskscreen.plans.monitoring import LABELLED_SCORES_SQL
from riskscreen.session import work_dir
from riskscreen.sources.tables import read_table

PATIENTS, REQUESTS = "patients", "requests"
COLUMNS = (schema.IDENTIFIER, *schema.FeatureSpec().role_columns(), schema.LABEL)


def observed_requests(requests: DataFrame, followups: DataFrame) -> DataFrame:
    """Requests with an outcome as labelled records in the columns of the training table.

    The first delivery of a request counts, so sending it again changes nothing. Unreadable
    inputs are null. An anonymous request is known by its request_id.
    """
    seen = outcomes.latest_outcomes(followups).select("request_id", F.col("outcome").alias(schema.LABEL))
    first = outcomes.dedupe_requests(requests).join(seen, "request_id")
    typed = cleaning.coerce_requests(first, ("request_id", "patient_ref", schema.LABEL))
    known_as = F.coalesce("patient_ref", F.col("request_id").cast("string")).alias(schema.IDENTIFIER)
    flags = {c: F.col(c).cast("double") for c in schema.BINARY_FEATURES}
    return typed.withColumns(flags).select(known_as, *COLUMNS[1:])


def refresh_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned patient records and observed requests in one labelled table, written by source and read back.

    The table is rebuilt as a whole from its feeds, so a repeated run gives the same table.
    """
    out = out_dir or work_dir(spark, "training_table")
    patients = cleaned_patients(spark, data_dir).select(F.lit(PATIENTS).alias("source"), *COLUMNS)
    observed = observed_requests(
        read_table(spark, data_dir, "screening_requests"), read_table(spark, data_dir, "followups")
    ).select(F.lit(REQUESTS).alias("source"), *COLUMNS)
    table = patients.unionByName(observed)
    table.write.mode("overwrite").partitionBy("source").parquet(f"{out}/training_table")
    return spark.read.schema(table.schema).parquet(f"{out}/training_table").select("source", *COLUMNS)


REFRESH_TRAINING_TABLE_SQL = CLEANED_PATIENTS_SQL + TYPED_REQUESTS_SQL + LABELLED_SCORES_SQL.replace("WITH", ",", 1) + f"""
SELECT 'patients' AS source, {", ".join(COLUMNS)} FROM clean
UNION ALL
SELECT 'requests', coalesce(patient_ref, request_id::VARCHAR), {", ".join(COLUMNS[1:-1])}, outcome
FROM asked JOIN latest USING (request_id)
"""
