"""Streaming jobs: landing, hourly action counts, per-user daily activity,
recent purchases and a prediction monitor.

Which rows count is decided by their own columns, never by a watermark, so a client
clock that runs ahead or a row that arrives out of order loses nothing.  A resent row
repeats every column; each micro-batch drops rows whose id was stored before under the
same receipt date, which touches only the stored ids of the dates in the batch.

Every micro-batch writes its rows or partial sums to a folder named after the batch id
(a replay rewrites the same folder), and readers add the partial sums up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlab.functions.columns import normalize_text, ratio
from eventlab.operators.cleaning import as_of_literal
from eventlab.operators.features import PURCHASE

BATCH_COL = "_batch_id"
DAY_COL = "_day"


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first, a few per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def counted_rows(events: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    """Rows that count: required fields present, value a non-negative number, not
    after ``as_of``; user and action lower-cased and trimmed of spaces."""
    value = F.col("value")
    keep = (
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("action").isNotNull()
        & value.isNotNull() & ~F.isnan(value) & (value >= 0) & (F.col("event_time") <= as_of_literal(as_of))
    )
    return events.where(keep).withColumns({
        "user_id": normalize_text(F.col("user_id")), "action": normalize_text(F.col("action"))
    })


def not_stored(batch: DataFrame, batch_id: int, store: str, id_col: str, time_col: str) -> DataFrame:
    """First row of every id that no earlier micro-batch stored under the same UTC date
    of ``time_col``, with that date as ``_day``.

    Only the folders of the batch's own dates are listed and read, however long the stream has run.
    """
    rows = batch.dropDuplicates([id_col]).withColumn(DAY_COL, F.to_date(time_col))
    days = [str(r[0]) for r in rows.select(DAY_COL).distinct().collect() if r[0]]
    id_type = batch.schema[id_col].dataType.simpleString()
    reader = batch.sparkSession.read.schema(f"{id_col} {id_type}, {DAY_COL} date, {BATCH_COL} long").option("basePath", store)
    try:
        stored = reader.parquet(f"{store}/{DAY_COL}={{{','.join(days)}}}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return rows
        raise
    earlier = stored.where(F.col(BATCH_COL) < batch_id)
    return rows.join(earlier.select(id_col, DAY_COL), [id_col, DAY_COL], "left_anti")


def is_late(limit_seconds: int) -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(limit_seconds * 1_000_000)


def _each_once(rows: DataFrame, name: str, checkpoint: str, id_col: str, time_col: str, available_now: bool,
               write: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Run ``write(new rows, batch folder)`` for every micro-batch, each id once."""
    store = f"{checkpoint}-ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{BATCH_COL}={batch_id}"
        # Spark switches adaptive plans off in streams.  No operator keeps state here, so a micro-batch
        # may be planned like any table: else small ones take as many tasks and files as the largest.
        for name in ("spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"):
            batch.sparkSession.conf.set(name, "true")
        fresh = not_stored(batch, batch_id, store, id_col, time_col).persist()
        try:
            write(fresh.drop(DAY_COL), folder)
            # A batch that runs again has the same dates, so it replaces exactly what it stored before.
            # Ids are brought together by date first: else every task writes a file for every date.
            fresh.select(id_col, DAY_COL, F.lit(batch_id).alias(BATCH_COL)).hint("rebalance", DAY_COL).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COL, BATCH_COL).parquet(store)
        finally:
            fresh.unpersist()

    writer = rows.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(handle).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that the micro-batches of a job wrote."""
    return spark.read.parquet(path).drop(BATCH_COL)


def read_totals(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: the partial sums of all micro-batches added up per key."""
    parts = read_batches(spark, path)
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def land_events(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Store every event once (resent copies dropped); read it with :func:`read_batches`."""
    return _each_once(file_stream(spark, source, schema, files_per_batch), "land_events", checkpoint,
                      "event_id", "received_at", available_now,
                      lambda rows, folder: rows.write.mode("overwrite").parquet(f"{sink}/{folder}"))


def hourly_action_counts(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                         as_of: str | dt.datetime | None, lateness_seconds: int = 86400,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Events and value per (UTC hour of event time, action) in ``out/counts``; rows
    received more than ``lateness_seconds`` after they happened go to ``out/late`` instead."""

    def write(rows: DataFrame, folder: str) -> None:
        rows.where(is_late(lateness_seconds)).write.mode("overwrite").parquet(f"{out}/late/{folder}")
        rows.where(~is_late(lateness_seconds)).groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "action") \
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value")) \
            .write.mode("overwrite").parquet(f"{out}/counts/{folder}")

    stream = counted_rows(file_stream(spark, source, schema, files_per_batch), as_of)
    return _each_once(stream, "hourly_counts", checkpoint, "event_id", "received_at", available_now, write)


def user_daily_activity(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                        as_of: str | dt.datetime | None, lateness_seconds: int = 3 * 86400,
                        available_now: bool = True, purchase: str = PURCHASE,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Events, purchases and value per user and UTC event date; rows later than
    ``lateness_seconds`` are left out."""

    def write(rows: DataFrame, folder: str) -> None:
        rows.groupBy("user_id", F.to_date("event_time").alias("event_date")) \
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("action") == purchase).alias("purchases"),
                 F.sum("value").alias("total_value")) \
            .write.mode("overwrite").parquet(f"{out}/{folder}")

    stream = counted_rows(file_stream(spark, source, schema, files_per_batch), as_of).where(~is_late(lateness_seconds))
    return _each_once(stream, "user_daily_activity", checkpoint, "event_id", "received_at", available_now, write)


def recent_purchase_feed(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                         as_of: str | dt.datetime | None, lateness_seconds: int = 3 * 86400,
                         available_now: bool = True, purchase: str = PURCHASE,
                         files_per_batch: int = 1) -> StreamingQuery:
    """Land counted purchases (by event date) and the latest counted event time of each
    batch, the two inputs of :func:`recent_purchases`."""

    def write(rows: DataFrame, folder: str) -> None:
        rows.where(F.col("action") == purchase).select(
            "event_id", "user_id", "event_time", "value", F.to_date("event_time").alias("event_date")) \
            .hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{out}/purchases/{folder}")
        rows.agg(F.max("event_time").alias("latest_event_time")).write.mode("overwrite").parquet(f"{out}/latest/{folder}")

    stream = counted_rows(file_stream(spark, source, schema, files_per_batch), as_of).where(~is_late(lateness_seconds))
    return _each_once(stream, "recent_purchases", checkpoint, "event_id", "received_at", available_now, write)


def recent_purchases(spark: SparkSession, out: str, window_seconds: int = 7 * 86400) -> DataFrame:
    """Per user: purchases and value in (T - window, T], T the latest counted event time."""
    t = read_batches(spark, f"{out}/latest").agg(F.max("latest_event_time")).first()[0]
    purchases = spark.read.schema("event_id long, user_id string, event_time timestamp, value double, "
                                  f"{BATCH_COL} long, event_date date").parquet(f"{out}/purchases")
    start = t - dt.timedelta(seconds=window_seconds) if t else None
    buys = purchases.where(
        (F.col("event_date") >= F.lit(start.date())) & (F.col("event_time") > F.lit(start))
        & (F.col("event_time") <= F.lit(t))
    ) if t else purchases.limit(0)
    return buys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases_7d"), F.sum("value").alias("value_7d"),
        F.max("event_time").alias("last_purchase_time"),
    )


def prediction_monitor(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str,
                       threshold: float = 0.5, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep the sums behind :func:`monitored_predictions` per run and UTC scoring date."""

    def write(rows: DataFrame, folder: str) -> None:
        rows.groupBy("run_id", F.to_date("scored_at").alias("scored_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("score").isNull()).alias("null_scores"),
            F.count_if(F.col("label").isNull()).alias("pending"), F.sum("score").alias("score_sum"),
            F.count("score").alias("scored"), F.count_if(F.col("score") >= threshold).alias("above")) \
            .write.mode("overwrite").parquet(f"{out}/{folder}")

    return _each_once(file_stream(spark, source, schema, files_per_batch), "prediction_monitor", checkpoint,
                      "prediction_id", "scored_at", available_now, write)


def monitored_predictions(spark: SparkSession, out: str) -> DataFrame:
    """Per run and UTC scoring date: rows, null scores, pending labels, mean score and
    the share of scores at or above the threshold; each prediction id once."""
    return read_totals(spark, out, ["run_id", "scored_date"]).select(
        "run_id", "scored_date", "rows", "null_scores", "pending",
        ratio(F.col("score_sum"), F.col("scored")).alias("mean_score"),
        ratio(F.col("above"), F.col("scored")).alias("predicted_share"))
