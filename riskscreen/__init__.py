"""Cardiac risk screening on Spark.

Cleans labelled patient records, makes exact stratified splits, fits feature
transforms and classifiers with Spark ML, evaluates scores with exact ROC and
precision-recall curves, picks the decision threshold with the highest recall at
a required precision, and scores request tables or streams with the packaged
model. Every job is a DataFrame plan; column names and parameters are arguments.
"""

__all__ = ["schema", "session"]
