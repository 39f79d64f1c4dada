"""Independent fits run at the same time: each step here waits until all the others have begun."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from riskscreen.plans import training


def test_folds_do_not_wait_for_each_other(spark):
    begun = threading.Barrier(3)

    class Scorer:
        def fit(self, rows):
            begun.wait(60)
            return self

        def transform(self, rows):
            return rows.withColumn("score", F.col("label") * 0.5 + 0.1)

    folded = spark.range(12).select((F.col("id") % 3).cast("int").alias("fold"), (F.col("id") % 2).cast("int").alias("label"))
    found = [tuple(r) for r in training.cross_validate(folded, Scorer).collect()]
    assert found == [(0, 8, 4, 1.0), (1, 8, 4, 1.0), (2, 8, 4, 1.0), (None, None, None, 1.0)]
