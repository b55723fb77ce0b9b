"""Forecast of what each customer will spend, from activity, conversion and order value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.functions.columns import epoch_seconds
from eventlab.operators.cleaning import as_of_literal
from eventlab.operators.features import PURCHASE


def forecast_user_revenue(events: DataFrame, cutoff: str | dt.datetime, horizon_days: int = 30, history_days: int = 60,
                          prior_events: int = 20, prior_purchases: int = 20, purchase: str = PURCHASE) -> DataFrame:
    """One row per user seen before ``cutoff``: what they spent in the ``horizon_days`` from then
    on, and a forecast of it that uses only events before.

    The forecast multiplies three figures of the last ``history_days``: the events expected in
    the horizon at the user's pace, the share of them that are purchases, and the mean order
    value.  Few events say little about the last two, so ``prior_events`` events and
    ``prior_purchases`` purchases of the average user are added to each user's own.

    Users are summed up with map-side combining, so busy accounts don't pile up.
    """
    at = epoch_seconds(as_of_literal(cutoff))
    second, day = epoch_seconds(F.col("event_time")), 86400
    bought, before = F.col("action") == purchase, F.col("event_time") < as_of_literal(cutoff)
    recent = before & (second >= at - history_days * day)
    later = ~before & (F.col("event_time") < as_of_literal(cutoff) + F.make_dt_interval(days=F.lit(horizon_days)))
    users = events.groupBy("user_id").agg(
        F.count_if(before).alias("seen"), F.count_if(recent).alias("n"), F.count_if(recent & bought).alias("p"),
        F.sum(F.when(recent & bought, F.col("value")).otherwise(0.0)).alias("v"),
        F.sum(F.when(later & bought, F.col("value")).otherwise(0.0)).alias("actual_value")).where("seen > 0")
    average = users.agg(F.coalesce(F.try_divide(F.sum("p"), F.sum("n")), F.lit(0.0)).alias("share"),
                        F.coalesce(F.try_divide(F.sum("v"), F.sum("p")), F.lit(0.0)).alias("order")).first()
    if average["share"] is None:
        return users.select("user_id", "actual_value", F.lit(0.0).alias("predicted_value"))
    share = (F.col("p") + prior_events * average["share"]) / (F.col("n") + prior_events)
    order = (F.col("v") + prior_purchases * average["order"]) / (F.col("p") + prior_purchases)
    return users.select("user_id", "actual_value", (F.col("n") * (horizon_days / history_days) * share * order).alias("predicted_value"))
