"""Cleaning of raw user events.

Rules, in the order :func:`clean_events` applies them:

1. drop rows missing ``user_id``, ``event_time``, ``action`` or ``value`` (NaN counts as missing);
2. lower-case ``user_id`` and ``action`` and strip surrounding spaces;
3. drop negative values;
4. optionally keep only values inside the interquartile fences (both ends included);
5. keep one row per (user, time, action): lowest value, then lowest tie-breaker;
6. drop events later than ``as_of``.

The filling of defaults exists as its own operator; inside the chain it would
never fire because rule 1 already removed the rows it would fill.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlab.functions.columns import normalize_text, text_to_double, text_to_timestamp
from eventlab.operators.quantiles import approx_quantiles, discrete_quantiles

# The four columns every event must carry, with their types.
REQUIRED_COLUMNS: dict[str, T.DataType] = {
    "user_id": T.StringType(),
    "event_time": T.TimestampType(),
    "action": T.StringType(),
    "value": T.DoubleType(),
}
DEDUP_KEY = ["user_id", "event_time", "action"]
IQR_MULTIPLIER = 1.5


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """``as_of`` as a timestamp literal; text and naive datetimes are read as UTC.

    ``None`` means the current time.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def enforce_schema(df: DataFrame) -> DataFrame:
    """Fail on a missing required column; convert mistyped ones, nulling what does not convert.

    Text times follow :func:`text_to_timestamp`, text values :func:`text_to_double`;
    other types use a tolerant cast.  Other columns pass through unchanged.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    converted = {}
    for name, wanted in REQUIRED_COLUMNS.items():
        actual = df.schema[name].dataType
        if type(actual) is type(wanted):
            continue
        col = F.col(name)
        if isinstance(actual, T.StringType) and isinstance(wanted, T.TimestampType):
            converted[name] = text_to_timestamp(col)
        elif isinstance(actual, T.StringType) and isinstance(wanted, T.DoubleType):
            converted[name] = text_to_double(col)
        else:
            converted[name] = col.try_cast(wanted)
    return df.withColumns(converted) if converted else df


def missing_required(value_col: str = "value") -> Column:
    """True for rows that rule 1 drops."""
    return (
        F.col("user_id").isNull()
        | F.col("event_time").isNull()
        | F.col("action").isNull()
        | F.col(value_col).isNull()
        | F.isnan(F.col(value_col))
    )


def drop_missing(df: DataFrame) -> DataFrame:
    return df.where(~missing_required())


def normalize_strings(df: DataFrame) -> DataFrame:
    return df.withColumns({"user_id": normalize_text(F.col("user_id")),
                           "action": normalize_text(F.col("action"))})


def fill_defaults(df: DataFrame, value: float = 0.0, action: str = "unknown") -> DataFrame:
    """Null value becomes ``value``, null action becomes ``action``; nothing else changes."""
    return df.withColumns({
        "value": F.coalesce(F.col("value"), F.lit(value)),
        "action": F.coalesce(F.col("action"), F.lit(action)),
    })


def filter_non_negative(df: DataFrame) -> DataFrame:
    return df.where(F.col("value") >= 0)


def iqr_fences(df: DataFrame, col: str = "value", relative_error: float | None = None) -> DataFrame:
    """One row: q1, q3, lower_fence, upper_fence.

    Exact discrete quartiles by default; with ``relative_error`` a mergeable
    sketch gives quartiles whose rank is within that share of the row count.
    """
    if relative_error is None:
        q = discrete_quantiles(df, col, [0.25, 0.75])
    else:
        q = approx_quantiles(df, col, [0.25, 0.75], relative_error)
    iqr = F.col("q3") - F.col("q1")
    return q.select(F.col("q0").alias("q1"), F.col("q1").alias("q3")).select(
        "q1", "q3",
        (F.col("q1") - IQR_MULTIPLIER * iqr).alias("lower_fence"),
        (F.col("q3") + IQR_MULTIPLIER * iqr).alias("upper_fence"),
    )


def fence_rows(df: DataFrame) -> DataFrame:
    """The rows the fences are measured on: rules 1-3 applied, repeats counted."""
    return filter_non_negative(normalize_strings(drop_missing(df)))


def outlier_bounds(df: DataFrame, relative_error: float | None = None) -> tuple[float | None, float | None]:
    """The two fences as numbers (a single-row aggregate brought to the Spark driver)."""
    row = iqr_fences(df, relative_error=relative_error).first()
    return (row["lower_fence"], row["upper_fence"]) if row else (None, None)


def within_bounds(bounds: tuple[float | None, float | None], col: str = "value") -> Column:
    lower, upper = bounds
    if lower is None or upper is None:
        return F.lit(False)
    return (F.col(col) >= F.lit(lower)) & (F.col(col) <= F.lit(upper))


def dedup_rank(order_extra: Sequence[str] = ("event_id",), extra_keys: Sequence[str] = ()) -> Column:
    """Row number inside a (user, time, action) group: lowest value first
    (nulls and NaN last), then the lowest tie-breaker columns."""
    order = [F.col("value").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order_extra]
    return F.row_number().over(Window.partitionBy(*DEDUP_KEY, *extra_keys).orderBy(*order))


def dedup_events(df: DataFrame, tie_breakers: Sequence[str] = ("event_id",)) -> DataFrame:
    """Keep one row per (user_id, event_time, action).

    The shuffle is on the full key, so one busy account spreads over many tasks.
    Columns missing from ``df`` are skipped as tie-breakers.
    """
    ties = [c for c in tie_breakers if c in df.columns]
    return df.withColumn("_rank", dedup_rank(ties)).where(F.col("_rank") == 1).drop("_rank")


def filter_not_future(df: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    return df.where(F.col("event_time") <= as_of_literal(as_of))


def clean_events(
    df: DataFrame,
    as_of: str | dt.datetime | None,
    handle_outliers: bool = True,
    relative_error: float | None = None,
    tie_breakers: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Rules 1-6 in order.  ``as_of=None`` means the current time."""
    df = fence_rows(enforce_schema(df))
    if handle_outliers:
        df = df.where(within_bounds(outlier_bounds(df, relative_error)))
    return filter_not_future(dedup_events(df, tie_breakers), as_of)


def cleaning_audit(
    df: DataFrame,
    as_of: str | dt.datetime | None,
    handle_outliers: bool = True,
) -> DataFrame:
    """Rows each rule removes, counted once at the first rule that drops them.

    One pass: every rule becomes a flag, and two aggregations count rows and distinct keys.
    """
    df = enforce_schema(df)
    bounds = outlier_bounds(fence_rows(df)) if handle_outliers else (float("-inf"), float("inf"))
    missing = missing_required()
    flagged = normalize_strings(df).withColumns({
        "_missing": missing,
        "_negative": ~missing & (F.col("value") < 0),
    })
    flagged = flagged.withColumn(
        "_outlier", ~F.col("_missing") & ~F.col("_negative") & ~within_bounds(bounds)
    )
    survivor = ~F.col("_missing") & ~F.col("_negative") & ~F.col("_outlier")
    # Of the survivors, one row per key stays; all other rows fall into one group per rule.
    keys = flagged.withColumn("_survivor", survivor).groupBy(
        "_missing", "_negative", "_outlier", "_survivor", *[F.when(F.col("_survivor"), F.col(c)).alias(c) for c in DEDUP_KEY]) \
        .agg(F.count("*").alias("_n"))
    counts = keys.agg(
        F.sum("_n").alias("n"),
        *[F.sum(F.when(F.col(f"_{r}"), F.col("_n")).otherwise(0)).alias(r) for r in ("missing", "negative", "outlier")],
        F.sum(F.when(F.col("_survivor"), F.col("_n") - 1).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("_survivor") & (F.col("event_time") > as_of_literal(as_of))).alias("future"),
    ).na.fill(0)
    rules = ["missing_required", "negative_value", "outlier", "duplicate", "future"]
    cols = ["missing", "negative", "outlier", "duplicate", "future"]
    removed_before = F.lit(0)
    rows = []
    for step, (rule, col) in enumerate(zip(rules, cols), start=1):
        rows.append(F.struct(F.lit(step).alias("step"), F.lit(rule).alias("rule"),
                             (F.col("n") - removed_before).alias("rows_in"),
                             F.col(col).alias("rows_removed")))
        removed_before = removed_before + F.col(col)
    rows.append(F.struct(F.lit(6).alias("step"), F.lit("kept").alias("rule"),
                         (F.col("n") - removed_before).alias("rows_in"),
                         F.lit(0).cast("bigint").alias("rows_removed")))
    return counts.select(F.inline(F.array(*rows)))
