"""Visits: each user's events separated by inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlab.operators.features import PURCHASE


def _seconds(later: str, earlier: str):
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000).cast("long")


def user_sessions(events: DataFrame, gap_seconds: int = 1800, purchase: str = PURCHASE) -> DataFrame:
    """One row per visit: an event within ``gap_seconds`` of the one before continues it.

    ``gap_seconds`` is at least 1, so events of the same second belong together; they are
    added up first.  Gaps are then found inside (user, day) windows of 86,400 rows at most, to
    which each user's last event of the earlier days is joined, so an account with a large
    share of all events spreads over its days.  What remains per user are stretches of a visit,
    at most one more per day.
    """
    seconds = events.groupBy("user_id", F.to_date("event_time").alias("_day"), F.date_trunc("second", "event_time").alias("_second")).agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count("*").alias("_n"),
        F.count_if(F.col("action") == purchase).alias("_p"), F.sum("value").alias("_v"))
    by_user = Window.partitionBy("user_id").orderBy("_day")
    days = seconds.groupBy("user_id", "_day").agg(F.max("_last").alias("_day_end")) \
        .select("user_id", "_day", F.lag("_day_end").over(by_user).alias("_earlier"))
    inside = Window.partitionBy("user_id", "_day").orderBy("_second")
    before = F.coalesce(F.lag("_last").over(inside), F.col("_earlier"))
    rows = seconds.join(days, ["user_id", "_day"]).withColumn("_before", before)
    opens = F.col("_before").isNull() | (
        F.unix_micros("_first") - F.unix_micros("_before") > gap_seconds * 1_000_000)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    stretches = rows.withColumn("_opened", F.when(opens, F.col("_first"))) \
        .withColumn("_start", F.last("_opened", ignorenulls=True).over(so_far)) \
        .groupBy("user_id", "_day", "_start").agg(
            F.min("_first").alias("_from"), F.max("_last").alias("session_end"), F.sum("_n").alias("events"),
            F.sum("_p").alias("purchases"), F.sum("_v").alias("total_value"))
    # A stretch without a start of its own continues the visit that the day began with.
    in_order = Window.partitionBy("user_id").orderBy("_from")
    visits = stretches.withColumn("session_start", F.last("_start", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("user_id", "session_start").agg(
            F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"), F.sum("total_value").alias("total_value"))
    previous = F.lag("session_end").over(Window.partitionBy("user_id").orderBy("session_start"))
    return visits.withColumn("_previous", previous).select(
        "user_id", "session_start", "session_end", _seconds("session_end", "session_start").alias("duration_seconds"),
        "events", "purchases", "total_value", _seconds("session_start", "_previous").alias("idle_seconds"))
