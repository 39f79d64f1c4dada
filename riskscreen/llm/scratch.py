"""Intermediate tables of one job, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.session import work_dir

BROADCAST_ROWS = 1_000_000


class Scratch:
    """Tables a job writes once and reads several times.

    A written table cuts the lineage: a lost executor re-reads files instead of
    recomputing what made them. All but the tables stored with keep=True are
    removed when the block ends; those back the job's result.

        with Scratch(spark, "job") as scratch:
            part = scratch.store(df)
            return scratch.store(result_of(part), keep=True)
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.made = spark, job, []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self.made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)

    def store(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """The rows of df, written as Parquet under a new folder and read back."""
        folder = work_dir(self.spark, self.job)
        df.write.parquet(folder)
        if not keep:
            self.made.append(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """df, marked for broadcast if it has at most `rows` rows; else it joins by shuffle.

    For stored tables of a few numbers per row, where counting is cheap and a row small.
    """
    return F.broadcast(df) if df.count() <= rows else df
