"""Reading the project's Parquet tables and small bounded dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, ddl: str | None = None) -> DataFrame:
    """One table of a data folder, stored as `<name>.parquet`, under its own or an explicit schema."""
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Rows of a small dimension, failing rather than pulling an unbounded table."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to hold it on the driver")
    return rows
