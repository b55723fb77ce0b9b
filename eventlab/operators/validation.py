"""Validation of landed drop lines: typed valid rows and quarantined lines with a reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.operators.cleaning import as_of_literal, enforce_schema, normalize_strings

# Reasons a line is quarantined, in the order they are checked; the first that applies wins.
REASONS = ["missing_user", "bad_time", "missing_action", "bad_value", "negative_value", "future_time"]


def split_valid_lines(lines: DataFrame, as_of: str | dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, bad lines with file_name, line_no, original texts and reason).

    One pass types every line; the two outputs are filters of the same plan.
    """
    texts = lines.select("*", F.col("event_time").alias("event_time_text"), F.col("value").alias("value_text"))
    typed = enforce_schema(texts)
    checks = [
        F.col("user_id").isNull() | (F.trim(F.col("user_id")) == ""),
        F.col("event_time").isNull(),
        F.col("action").isNull(),
        F.col("value").isNull() | F.isnan(F.col("value")),
        F.col("value") < 0,
        F.col("event_time") > as_of_literal(as_of),
    ]
    reason = F.lit(None).cast("string")
    for name, check in reversed(list(zip(REASONS, checks))):
        reason = F.when(check, F.lit(name)).otherwise(reason)
    flagged = typed.withColumn("reason", reason)
    bad = flagged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "event_time_text", "value_text", "reason"
    )
    valid = normalize_strings(flagged.where(F.col("reason").isNull())).drop(
        "reason", "event_time_text", "value_text"
    )
    return valid, bad
