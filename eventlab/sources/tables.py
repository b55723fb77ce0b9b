"""Read the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG = "event_log"
LANDING_ROWS = "landing_rows"
PREDICTION_LOG = "prediction_log"
MODEL_RUNS = "model_runs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name))


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_LOG)


def landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_ROWS)


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PREDICTION_LOG)


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_RUNS)
