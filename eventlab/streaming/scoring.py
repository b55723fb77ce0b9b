"""Scores for events as they arrive, from what was known of the user by then.

Every micro-batch counts the user's earlier events: those of earlier batches come from a
versioned table of totals per user, those of the batch itself from its arrival order.  The
table remembers which batch changed a user last and the totals before it, so a batch that is
run again after a failure finds the same history and writes the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlab.functions.columns import ratio
from eventlab.operators import features, prepare, training
from eventlab.operators.cleaning import as_of_literal
from eventlab.operators.features import PURCHASE
from eventlab.operators.training import GBTSettings
from eventlab.sources import versioned
from eventlab.streaming.jobs import _each_once, counted_rows, file_stream

INPUTS = ["value", "hour", "day_of_week", "day_of_month", "is_weekend", "prior_events", "prior_purchases", "prior_share"]


def with_prior_counts(rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Add ``prior_events`` and ``prior_purchases``: the user's rows that arrived before, ties
    by event id, and what ``history`` (user_id, events, purchases) adds to them.

    Rows are put in order inside hours of arrival and hours among themselves, so a busy
    account spreads over many windows.
    """
    rows = rows.withColumns({"_hour": F.date_trunc("hour", "received_at"), "_bought": (F.col("action") == PURCHASE).cast("long")})
    before = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "_hour").agg(F.count("*").alias("_n"), F.sum("_bought").alias("_p")).select(
        "user_id", "_hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_n", "_p")])
    if history is not None:
        hours = hours.join(history, "user_id", "left").select(
            "user_id", "_hour", (F.col("_n") + F.coalesce("events", F.lit(0))).alias("_n"),
            (F.col("_p") + F.coalesce("purchases", F.lit(0))).alias("_p"))
    inside = Window.partitionBy("user_id", "_hour").orderBy("received_at", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(hours, ["user_id", "_hour"]).withColumns({
        "prior_events": F.col("_n") + F.count("event_id").over(inside),
        "prior_purchases": F.col("_p") + F.coalesce(F.sum("_bought").over(inside), F.lit(0)),
    }).drop("_hour", "_bought", "_n", "_p")


def _with_inputs(rows: DataFrame) -> DataFrame:
    share = F.coalesce(ratio(F.col("prior_purchases"), F.col("prior_events")), F.lit(0.0))
    # Infinite values count, but models take finite numbers only.
    finite = F.least(F.col("value"), F.lit(1e15))
    return prepare.assemble_features(features.add_calendar(rows).withColumns({"prior_share": share, "value": finite}), INPUTS)


def fit_arrival_model(events: DataFrame, go_live: str, as_of: str | dt.datetime, path: str,
                      settings: GBTSettings = GBTSettings(max_iter=20, max_depth=5)) -> str:
    """Fit boosted trees on the events received before ``go_live`` and save them to ``path``."""
    earlier = counted_rows(events.where(F.col("received_at") < as_of_literal(go_live)).dropDuplicates(["event_id"]), as_of)
    rows = _with_inputs(prepare.derive_label(with_prior_counts(earlier)))
    rows = prepare.apply_class_weights(rows, prepare.class_weights(rows)).select("label", "features", "class_weight").checkpoint()
    return training.save_with_signature(training.fit_gbt(rows, settings), rows, path)


def score_arrivals(spark: SparkSession, source: str, schema: StructType, model: str, out: str, checkpoint: str,
                   as_of: str | dt.datetime, go_live: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Score every event received from ``go_live`` on with the saved ``model``; earlier ones
    only count as history.

    Read the scores below ``out``/scores with :func:`eventlab.streaming.jobs.read_batches`.
    """
    loaded = training.load_model(spark, model)
    totals = f"{out}/users"

    def write(rows: DataFrame, folder: str) -> None:
        session, batch = rows.sparkSession, int(folder.partition("=")[2])
        history = None
        if versioned.version(session, totals):
            known = F.col("last_batch") < batch
            history = versioned.read(session, totals).select(
                "user_id", F.when(known, F.col("events")).otherwise(F.col("events_before")).alias("events"),
                F.when(known, F.col("purchases")).otherwise(F.col("purchases_before")).alias("purchases"))
        counted = with_prior_counts(counted_rows(rows, as_of), history).persist()
        try:
            live = counted.where(F.col("received_at") >= as_of_literal(go_live))
            training.score(loaded, _with_inputs(live)).select(
                "event_id", "user_id", "event_time", "prior_events", "prior_purchases", "score") \
                .write.mode("overwrite").parquet(f"{out}/scores/{folder}")
            # A user's first row of the batch holds the totals before it.
            users = counted.groupBy("user_id").agg(
                F.min("prior_events").alias("events_before"), F.min("prior_purchases").alias("purchases_before"),
                F.count("*").alias("_n"), F.count_if(F.col("action") == PURCHASE).alias("_p")).select(
                "user_id", (F.col("events_before") + F.col("_n")).alias("events"),
                (F.col("purchases_before") + F.col("_p")).alias("purchases"), "events_before", "purchases_before",
                F.lit(batch).cast("long").alias("last_batch"))
            if versioned.version(session, totals):
                versioned.replace_keys(users, users, totals, "user_id")
            else:
                versioned.replace(users, totals)
        finally:
            counted.unpersist()

    return _each_once(file_stream(spark, source, schema, files_per_batch), "score_arrivals", checkpoint,
                      "event_id", "received_at", available_now, write)
