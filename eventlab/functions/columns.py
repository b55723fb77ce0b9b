"""Scalar column expressions: text typing, calendar parts, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time texts: 'YYYY-MM-DD HH:MM:SS[.fff]' or the ISO form with
# 'T' between date and time and an optional trailing 'Z' (UTC).
TIME_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?|T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?)$"
)
# Accepted value texts after trimming spaces: a signed decimal with optional
# exponent, or the literal NaN.
NUMBER_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

SECONDS_PER_DAY = 86400


def text_to_timestamp(text: Column) -> Column:
    """Typed event time from text; null when the text has another shape or is no real date."""
    normalized = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))
    return F.when(text.rlike(TIME_TEXT_PATTERN), parsed).cast("timestamp")


def text_to_double(text: Column) -> Column:
    """Typed value from text: spaces trimmed, decimal or exponent form, 'NaN'; else null."""
    trimmed = F.trim(text)
    return (
        F.when(trimmed == F.lit("NaN"), F.lit(float("nan")))
        .when(trimmed.rlike(NUMBER_TEXT_PATTERN), trimmed.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def normalize_text(c: Column) -> Column:
    """Lower-case, then strip leading and trailing spaces (tabs stay)."""
    return F.trim(F.lower(c))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(ts)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, weekday (1 = Sunday), day of month, ISO week, month, epoch seconds, weekend flag.

    Values follow the session time zone; the jobs run in UTC.
    """
    dow = F.dayofweek(ts)
    return {
        "hour": F.hour(ts),
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(ts),
        "week_of_year": F.weekofyear(ts),
        "month": F.month(ts),
        "event_timestamp": epoch_seconds(ts),
        "is_weekend": dow.isin(1, 7).cast("int"),
    }


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null on a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def zero_if_null_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0.0 when the divisor is zero (classification metrics)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))
