"""Per-event behavioural features: calendar parts, lifetime totals, trailing windows.

Skew-safe layout
----------------
A plain ``Window.partitionBy("user_id")`` puts all of a user's rows in one
task, and one crawler account can hold a large share of the log.  Instead:

* events collapse to one row per (user, second) — the *second grain*; all
  frames here are defined on whole seconds, so nothing is lost;
* seconds are grouped into day buckets (user, day): at most 86 400 rows each,
  whatever the user's volume;
* a trailing frame ``[s - W, s]`` (``W`` whole days) is the suffix of day
  ``d - W/86400`` from ``s - W``, plus the full days in between, plus the
  prefix of day ``d`` up to ``s``.  Prefix and suffix sums are windows inside
  one (user, day) bucket; the full days come from a window over the small
  per-user table of day totals (one row per active day);
* lifetime totals are aggregations with map-side combining, joined to the day
  buckets rather than to the events, so no join key carries a whole user.

Every partial sum adds real values (no subtraction of running totals), so
floating-point results match a direct sum up to summation order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.functions.columns import SECONDS_PER_DAY, calendar_columns, epoch_seconds, ratio
from eventlab.operators.cleaning import as_of_literal
from eventlab.session import checkpoint_root

PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
WEEK_SECONDS = 7 * SECONDS_PER_DAY
# Activity segments: 2 from HIGH lifetime events, 1 from LOW, else 0.
SEGMENT_LOW = 20
SEGMENT_HIGH = 100

CALENDAR_COLUMNS = ["hour", "day_of_week", "day_of_month", "week_of_year", "month",
                    "event_timestamp", "is_weekend"]
LIFETIME_COLUMNS = ["total_value", "total_events", "purchase_events", "add_to_cart_events",
                    "purchase_ratio", "add_to_cart_ratio"]
ROLLING_COLUMNS = ["rolling_purchase_7d", "rolling_value_7d", "rolling_events_7d",
                   "rolling_avg_value_7d"]
FEATURE_COLUMNS = (CALENDAR_COLUMNS + LIFETIME_COLUMNS + ROLLING_COLUMNS
                   + ["active_days", "avg_events_per_day", "max_event_time", "recency_days",
                      "user_segment"])

_SEC = "_sec"
_DAY = "_day"
_TAG = "_tag"  # 0 = a real second of activity, 1 = a frame-start lookup
_MEASURES = ["_n", "_p", "_v"]  # events, purchases, value


def add_calendar(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    return df.withColumns(calendar_columns(F.col(time_col)))


def segment(total_events: Column, low: int = SEGMENT_LOW, high: int = SEGMENT_HIGH) -> Column:
    return F.when(total_events >= high, 2).when(total_events >= low, 1).otherwise(0).cast("int")


def activity_by_second(events: DataFrame, purchase: str = PURCHASE, cart: str = ADD_TO_CART) -> DataFrame:
    """One row per (user_id, second): events, purchases, cart adds, value, latest time."""
    return (
        events.withColumn(_SEC, epoch_seconds(F.col("event_time")))
        .groupBy("user_id", _SEC)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("action") == purchase).alias("_p"),
            F.count_if(F.col("action") == cart).alias("_c"),
            F.sum("value").alias("_v"),
            F.min("event_time").alias("_first_time"),
            F.max("event_time").alias("_last_time"),
        )
        .withColumn(_DAY, F.floor(F.col(_SEC) / SECONDS_PER_DAY))
    )


def _days_table(seconds: DataFrame, window_days: int) -> DataFrame:
    """Per (user, day): day totals, the full days inside a trailing frame, the
    totals of all earlier days, and the latest active second before the day."""
    days = seconds.groupBy("user_id", _DAY).agg(
        *[F.sum(m).alias(f"{m}_day") for m in _MEASURES + ["_c"]],
        F.max(_SEC).alias("_last_sec_day"),
        F.min("_first_time").alias("_first_time"),
        F.max("_last_time").alias("_last_time"),
    )
    by_day = Window.partitionBy("user_id").orderBy(_DAY)
    between = by_day.rangeBetween(-(window_days - 1), -1)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for m in _MEASURES:
        cols[f"{m}_mid"] = (
            F.coalesce(F.sum(f"{m}_day").over(between), F.lit(0)) if window_days > 1 else F.lit(0)
        )
        cols[f"{m}_earlier"] = F.coalesce(F.sum(f"{m}_day").over(earlier), F.lit(0))
    cols["_last_sec_earlier"] = F.max("_last_sec_day").over(earlier)
    return days.withColumns(cols)


def _prefix_sums(seconds: DataFrame) -> DataFrame:
    """Per second, the sums of its (user, day) up to it and before it, and the previous
    active second of that day."""
    order = Window.partitionBy("user_id", _DAY).orderBy(_SEC)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return seconds.select(
        "user_id", _SEC, _DAY, F.max(_SEC).over(before).alias("_prev_sec_day"),
        *[F.sum(m).over(upto).alias(f"{m}_upto") for m in _MEASURES],
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"{m}_before") for m in _MEASURES],
    )


def _suffix_sums(seconds: DataFrame, window_seconds: int) -> DataFrame:
    """Per second, what its trailing frame holds of the frame's first day."""
    real = seconds.select("user_id", _SEC, _DAY, *_MEASURES, F.lit(0).alias(_TAG))
    starts = seconds.select(
        "user_id",
        (F.col(_SEC) - window_seconds).alias(_SEC),
        (F.col(_DAY) - window_seconds // SECONDS_PER_DAY).alias(_DAY),
        *[F.lit(0).cast(seconds.schema[m].dataType).alias(m) for m in _MEASURES],
        F.lit(1).alias(_TAG),
    )
    # Backwards from the day's end, so that the sums run on from row to row; a frame that ends at
    # the last row would be added up anew for every row.  A frame start comes after a real second
    # at the same instant: "from s - W on" includes it.
    backwards = Window.partitionBy("user_id", _DAY).orderBy(F.col(_SEC).desc(), F.col(_TAG)) \
        .rowsBetween(Window.unboundedPreceding, 0)
    sums = real.unionByName(starts).withColumns({f"{m}_after": F.sum(m).over(backwards) for m in _MEASURES})
    return sums.where(F.col(_TAG) == 1).select(
        "user_id", (F.col(_SEC) + window_seconds).alias(_SEC), *[f"{m}_after" for m in _MEASURES])


def second_features(
    events: DataFrame,
    window_seconds: int = WEEK_SECONDS,
    purchase: str = PURCHASE,
    cart: str = ADD_TO_CART,
    materialize: bool = True,
) -> DataFrame:
    """One row per (user_id, second) with trailing-frame, prior and lifetime measures.

    Columns: user_id, _sec and
    ``win_n/win_p/win_v`` for the frame [s - W, s] (same-second rows included),
    ``pwin_n/pwin_p/pwin_v`` for [s - W, s - 1],
    ``prior_n/prior_p/prior_v`` for all seconds before s,
    ``prev_sec`` the latest earlier active second, and per-user lifetime
    totals ``life_n/life_p/life_c/life_v``, ``life_days``, ``first_time``, ``last_time``.
    """
    if window_seconds % SECONDS_PER_DAY or window_seconds < SECONDS_PER_DAY:
        raise ValueError("window_seconds must be a positive whole number of days")
    window_days = window_seconds // SECONDS_PER_DAY
    seconds = activity_by_second(events, purchase, cart)
    if materialize:
        # Four consumers read this table: compute it once and cut the lineage.
        checkpoint_root(events.sparkSession)
        seconds = seconds.checkpoint(eager=True)
    days = _days_table(seconds, window_days)
    life = days.groupBy("user_id").agg(
        *[F.sum(f"{m}_day").alias(f"life{m}") for m in _MEASURES + ["_c"]],
        F.count(F.lit(1)).alias("life_days"),
        F.min("_first_time").alias("first_time"),
        F.max("_last_time").alias("last_time"),
    )
    days = days.join(life, "user_id")
    # Days first: the sums before are already dealt out by day, and the frame starts, like the
    # events that callers join, by second.
    joined = _prefix_sums(seconds).join(days, ["user_id", _DAY], "inner") \
        .join(_suffix_sums(seconds, window_seconds), ["user_id", _SEC], "left")
    out = {}
    for m in _MEASURES:
        name = m.strip("_")
        start_part = F.coalesce(F.col(f"{m}_after"), F.lit(0))
        out[f"win_{name}"] = start_part + F.col(f"{m}_mid") + F.col(f"{m}_upto")
        out[f"pwin_{name}"] = start_part + F.col(f"{m}_mid") + F.col(f"{m}_before")
        out[f"prior_{name}"] = F.col(f"{m}_earlier") + F.col(f"{m}_before")
    out["prev_sec"] = F.coalesce(F.col("_prev_sec_day"), F.col("_last_sec_earlier"))
    return joined.select(
        "user_id", _SEC, *[v.alias(k) for k, v in out.items()],
        F.col("life_n"), F.col("life_p"), F.col("life_c"), F.col("life_v"),
        F.col("life_days"), F.col("first_time"), F.col("last_time"),
    )


def event_features(
    events: DataFrame,
    as_of: str | dt.datetime | None,
    window_seconds: int = WEEK_SECONDS,
    segment_low: int = SEGMENT_LOW,
    segment_high: int = SEGMENT_HIGH,
    purchase: str = PURCHASE,
    cart: str = ADD_TO_CART,
) -> DataFrame:
    """All input columns plus the 22 feature columns, one row per input row.

    The trailing frame is ``[s - window, s]`` on whole seconds, so it includes
    the row itself and later rows of its second; lifetime columns cover all
    of the user's rows.  Both therefore see the row's own action.
    """
    per_second = second_features(events, window_seconds, purchase, cart)
    as_of_sec = epoch_seconds(as_of_literal(as_of))
    n = F.col("life_n")
    feats = per_second.select(
        "user_id", _SEC,
        F.col("life_v").alias("total_value"),
        n.alias("total_events"),
        F.col("life_p").alias("purchase_events"),
        F.col("life_c").alias("add_to_cart_events"),
        ratio(F.col("life_p"), n).alias("purchase_ratio"),
        ratio(F.col("life_c"), n).alias("add_to_cart_ratio"),
        F.col("win_p").alias("rolling_purchase_7d"),
        F.col("win_v").alias("rolling_value_7d"),
        F.col("win_n").alias("rolling_events_7d"),
        ratio(F.col("win_v"), F.col("win_n")).alias("rolling_avg_value_7d"),
        F.col("life_days").alias("active_days"),
        ratio(n, F.col("life_days")).alias("avg_events_per_day"),
        F.col("last_time").alias("max_event_time"),
        ((as_of_sec - epoch_seconds(F.col("last_time"))) / F.lit(float(SECONDS_PER_DAY))).alias("recency_days"),
        segment(n, segment_low, segment_high).alias("user_segment"),
    )
    base = events.withColumn(_SEC, epoch_seconds(F.col("event_time")))
    joined = base.join(feats, ["user_id", _SEC], "inner")
    return add_calendar(joined).select(*events.columns, *FEATURE_COLUMNS)


def rolling_activity(events: DataFrame, window_seconds: int = WEEK_SECONDS,
                     purchase: str = PURCHASE) -> DataFrame:
    """Per event: purchases, value and events of the user over ``[s - window, s]``."""
    per_second = second_features(events, window_seconds, purchase).select(
        "user_id", _SEC,
        F.col("win_p").alias("rolling_purchase_7d"),
        F.col("win_v").alias("rolling_value_7d"),
        F.col("win_n").alias("rolling_events_7d"),
        ratio(F.col("win_v"), F.col("win_n")).alias("rolling_avg_value_7d"),
    )
    base = events.select("event_id", "user_id", epoch_seconds(F.col("event_time")).alias(_SEC))
    return base.join(per_second, ["user_id", _SEC], "inner").select(
        "event_id", "user_id", F.col(_SEC).alias("event_timestamp"), *ROLLING_COLUMNS
    )


def point_in_time_features(events: DataFrame, window_seconds: int = WEEK_SECONDS,
                           purchase: str = PURCHASE) -> DataFrame:
    """Leak-free features: only the user's rows from strictly earlier seconds count."""
    per_second = second_features(events, window_seconds, purchase).select(
        "user_id", _SEC,
        F.col("prior_n").alias("prior_events"),
        F.col("prior_p").alias("prior_purchases"),
        F.coalesce(F.col("prior_v"), F.lit(0.0)).alias("prior_value"),
        ratio(F.col("prior_p"), F.col("prior_n")).alias("prior_purchase_ratio"),
        F.col("pwin_p").alias("rolling_purchase_7d"),
        F.coalesce(F.col("pwin_v"), F.lit(0.0)).alias("rolling_value_7d"),
        F.col("pwin_n").alias("rolling_events_7d"),
        (F.col(_SEC) - F.col("prev_sec")).alias("recency_seconds"),
    )
    base = events.select("event_id", "user_id", epoch_seconds(F.col("event_time")).alias(_SEC))
    joined = base.join(per_second, ["user_id", _SEC], "inner")
    return joined.select("event_id", "user_id", *[c for c in per_second.columns if c not in ("user_id", _SEC)])


def user_lifetime_stats(events: DataFrame, purchase: str = PURCHASE, cart: str = ADD_TO_CART) -> DataFrame:
    """One row per user: totals, ratios, active days, events per active day, first and last time."""
    days = events.groupBy("user_id", F.to_date("event_time").alias("_date")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("action") == purchase).alias("_p"),
        F.count_if(F.col("action") == cart).alias("_c"),
        F.sum("value").alias("_v"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    per_user = days.groupBy("user_id").agg(
        F.sum("_v").alias("total_value"),
        F.sum("_n").alias("total_events"),
        F.sum("_p").alias("purchase_events"),
        F.sum("_c").alias("add_to_cart_events"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("_first").alias("first_event_time"),
        F.max("_last").alias("max_event_time"),
    )
    n = F.col("total_events")
    return per_user.select(
        "user_id", "total_value", "total_events", "purchase_events", "add_to_cart_events",
        ratio(F.col("purchase_events"), n).alias("purchase_ratio"),
        ratio(F.col("add_to_cart_events"), n).alias("add_to_cart_ratio"),
        "active_days",
        ratio(n, F.col("active_days")).alias("avg_events_per_day"),
        "first_event_time", "max_event_time",
    )


def active_days(events: DataFrame) -> DataFrame:
    """Distinct UTC dates per user (partial aggregation, so busy users do not pile up)."""
    return (
        events.groupBy("user_id", F.to_date("event_time").alias("_date")).agg(F.lit(1).alias("_x"))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))
    )


def value_ratios(lifetime: DataFrame) -> DataFrame:
    """The four documented per-user ratios; a zero divisor gives null."""
    return lifetime.select(
        "user_id",
        ratio(F.col("total_value"), F.col("total_events")).alias("avg_value_per_event"),
        ratio(F.col("purchase_events"), F.col("total_value")).alias("purchase_conversion_value_ratio"),
        ratio(F.col("add_to_cart_events"), F.col("total_value")).alias("cart_conversion_value_ratio"),
        ratio(F.col("active_days"), F.col("total_events")).alias("avg_days_between_events"),
    )


def user_feature_snapshot(
    events: DataFrame,
    as_of: str | dt.datetime | None,
    recent_seconds: int = WEEK_SECONDS,
    segment_low: int = SEGMENT_LOW,
    segment_high: int = SEGMENT_HIGH,
) -> DataFrame:
    """One row per user: lifetime features, recency and segment at ``as_of``,
    and the events in the last ``recent_seconds`` before it."""
    as_of_ts = as_of_literal(as_of)
    start = as_of_ts - F.make_interval(secs=F.lit(recent_seconds))
    recent = (
        events.where((F.col("event_time") > start) & (F.col("event_time") <= as_of_ts))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("last_7d_events"))
    )
    life = user_lifetime_stats(events)
    return life.join(recent, "user_id", "left").select(
        "user_id", "total_value", "total_events", "purchase_events", "purchase_ratio",
        "active_days", "avg_events_per_day", "max_event_time",
        ((epoch_seconds(as_of_ts) - epoch_seconds(F.col("max_event_time"))) / F.lit(float(SECONDS_PER_DAY)))
        .alias("recency_days"),
        segment(F.col("total_events"), segment_low, segment_high).alias("user_segment"),
        F.coalesce(F.col("last_7d_events"), F.lit(0)).cast("bigint").alias("last_7d_events"),
    )


def user_segments(events: DataFrame, low: int = SEGMENT_LOW, high: int = SEGMENT_HIGH,
                  purchase: str = PURCHASE) -> DataFrame:
    """Users, events and purchases per activity segment; all three segments always present."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("action") == purchase).alias("_p")
    )
    per_segment = per_user.groupBy(segment(F.col("_n"), low, high).alias("user_segment")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").alias("events"), F.sum("_p").alias("purchases")
    )
    spark = events.sparkSession
    all_segments = spark.range(3).select(F.col("id").cast("int").alias("user_segment"))
    return all_segments.join(F.broadcast(per_segment), "user_segment", "left").select(
        "user_segment",
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        ratio(F.col("purchases"), F.col("events")).alias("purchase_rate"),
    )
