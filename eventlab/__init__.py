"""Behavioural event analytics and purchase prediction on Spark.

The package is a set of DataFrame -> DataFrame operators (cleaning, features,
sampling, evaluation, training) plus jobs that read a folder of Parquet tables
and compose those operators.  Row-level data stays on the executors; only
model parameters and single-row aggregates are brought to the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
