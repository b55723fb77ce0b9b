"""Jobs that prepare training rows, fit purchase models and score events."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.operators import evaluation, features, prepare, sampling, training
from eventlab.operators.training import GBTSettings
from eventlab.plans.events import ACTIVITY_COLUMNS, DATA_AS_OF, clean_event_log, event_feature_table, materialized_clean_log
from eventlab.session import checkpoint_root, scratch_path
from eventlab.sources import tables

logger = logging.getLogger(__name__)

TEST_SIZE = 0.2
SEED = 42


def labelled_features(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """The feature table with the purchase label."""
    return prepare.derive_label(event_feature_table(spark, folder, as_of))


def labelled_events(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Clean events with the purchase label."""
    return prepare.derive_label(clean_event_log(spark, folder, as_of))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut the lineage before iterative use: a reliable checkpoint in the shared folder."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def event_labels(spark: SparkSession, folder: str) -> DataFrame:
    """event_id and the purchase label of every feature row.

    Feature rows are the clean events, so the features themselves are not computed.
    """
    return labelled_events(spark, folder).select("event_id", "label")


def label_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, inverse-frequency weight and balanced weight per label."""
    return prepare.class_weights(event_labels(spark, folder))


def weighted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's label with its class weight n / n_c."""
    rows = materialize(spark, event_labels(spark, folder))
    return prepare.apply_class_weights(rows, prepare.class_weights(rows)).select("event_id", "label", "class_weight")


def random_split(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Seeded train/test membership of every labelled event."""
    return sampling.split_random(event_labels(spark, folder), test_size, seed)


def stratified_split(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Train/test membership keeping the purchase share in both parts."""
    # Read twice (class counts, then ranks): compute the rows once.
    rows = materialize(spark, labelled_events(spark, folder).select("event_id", "label", "event_time"))
    return sampling.split_stratified(rows, "label", test_size, seed).select("event_id", "label", "event_time", "split")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Cross-validation fold of every labelled event, classes spread evenly."""
    rows = materialize(spark, event_labels(spark, folder))
    return sampling.folds_stratified(rows, k, "label", seed).select("event_id", "label", "fold")


def assembled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen model inputs of each feature row as one array."""
    return prepare.assemble_features(labelled_features(spark, folder)).select("event_id", "label", "features")


def standardized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs centred and scaled by their population deviation."""
    rows = materialize(spark, assembled_rows(spark, folder))
    return prepare.standardize(rows).select("event_id", "label", "scaled")


def training_rows(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SEED,
                  inputs: Sequence[str] = prepare.MODEL_FEATURES) -> DataFrame:
    """Labelled, weighted (before the split), assembled and randomly split rows."""
    return _timed_training_rows(spark, folder, test_size, seed, inputs).drop("event_time")


def _timed_training_rows(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SEED,
                         inputs: Sequence[str] = prepare.MODEL_FEATURES) -> DataFrame:
    clean = materialized_clean_log(spark, folder)
    rows = prepare.assemble_features(prepare.derive_label(features.event_features(clean, DATA_AS_OF)), inputs)
    # Feature rows are the clean events, so classes are counted without computing the features again.
    weighted = prepare.apply_class_weights(rows, prepare.class_weights(prepare.derive_label(clean)))
    return sampling.split_random(weighted, test_size, seed).select(
        "event_id", "label", "event_time", "class_weight", "features", "split"
    )


def _fit_gbt_on_split(spark: SparkSession, folder: str, settings: GBTSettings):
    rows = materialize(spark, _timed_training_rows(spark, folder))
    model = training.fit_gbt(rows.where(F.col("split") == "train"), settings)
    return model, rows


def gbt_test_scores(spark: SparkSession, folder: str, settings: GBTSettings = GBTSettings()) -> DataFrame:
    """Fit weighted boosted trees on the training rows; score the held-out rows."""
    model, rows = _fit_gbt_on_split(spark, folder, settings)
    return training.score(model, rows.where(F.col("split") == "test")).select("event_id", "label", "score")


def save_gbt_model(spark: SparkSession, folder: str, out: str | None = None, settings: GBTSettings = GBTSettings()) -> str:
    """Fit weighted boosted trees on the training rows and save them; return the model's path."""
    model, rows = _fit_gbt_on_split(spark, folder, settings)
    return training.save_with_signature(model, rows.where(F.col("split") == "test"), out or scratch_path(spark, "gbt-model"))


def scored_events(spark: SparkSession, folder: str, settings: GBTSettings = GBTSettings()) -> DataFrame:
    """Score every feature row with the fitted boosted-tree model."""
    model, rows = _fit_gbt_on_split(spark, folder, settings)
    return training.score(model, rows).select("event_id", "label", "event_time", "score")


def model_roundtrip(spark: SparkSession, folder: str, settings: GBTSettings = GBTSettings(),
                    out: str | None = None) -> DataFrame:
    """Save the fitted model with its input signature and examples, reload it in a
    fresh session and score the held-out rows with both."""
    model, rows = _fit_gbt_on_split(spark, folder, settings)
    test = rows.where(F.col("split") == "test")
    path = training.save_with_signature(model, test, out or scratch_path(spark, "gbt-model"))
    fresh = spark.newSession()
    reloaded = training.load_model(fresh, path)
    before = training.score(model, test).select("event_id", F.col("score").alias("score_before"))
    after = training.score(reloaded, test).select("event_id", F.col("score").alias("score_after"))
    return before.join(after, "event_id")


def retrain_logged_run(spark: SparkSession, folder: str, run_id: str = "run-20251117-gbt-b2c9",
                       as_of: str = DATA_AS_OF) -> DataFrame:
    """Refit a finished boosted-tree run from its logged settings, features and time
    range, then score the events from its training cut-off up to ``as_of``."""
    runs = tables.model_runs(spark, folder).where(F.col("run_id") == run_id).collect()
    if not runs:
        raise ValueError(f"unknown run {run_id}")
    run = runs[0]
    if run["trainer"] != "gbt" or run["status"] != "finished":
        raise ValueError(f"run {run_id} is not a finished boosted-tree run")
    settings = training.logged_settings(run, GBTSettings)
    # Read three times (class counts, fit, later events): compute the features once.
    feats = materialize(spark, prepare.assemble_features(labelled_features(spark, folder, as_of), list(run["features"]))
                        .select("event_id", "event_time", "label", "features"))
    start, cut = F.lit(run["train_from"]), F.lit(run["train_to"])
    train = feats.where((F.col("event_time") >= start) & (F.col("event_time") < cut))
    train = materialize(spark, prepare.apply_class_weights(train, prepare.class_weights(train)))
    model = training.fit_gbt(train, settings)
    later = feats.where(F.col("event_time") >= cut)
    return training.score(model, later).select("event_id", "label", "score")


# What was known of a user before an event, besides the event's own value and time.
PRIOR_INPUTS = ["prior_events", "prior_purchases", "prior_value", "prior_purchase_ratio", "rolling_purchase_7d", "rolling_value_7d",
                "rolling_events_7d", "recency_seconds"]
TIME_INPUTS = ["hour", "day_of_week", "day_of_month", "week_of_year", "month", "is_weekend"]


def walk_forward_backtest(spark: SparkSession, folder: str, months: Sequence[str] = ("2025-10-01", "2025-11-01"),
                          as_of: str = DATA_AS_OF, settings: GBTSettings = GBTSettings(max_iter=20, max_depth=5)) -> DataFrame:
    """For each month, fit boosted trees on all events before it and score the month's events.

    Inputs are the event's value and time and what the user had done in earlier seconds, so no
    score depends on the event's own action or on later events.  Each month's ROC AUC is logged.
    A month without both classes before it gets the earlier share of purchases as score.
    """
    clean = materialized_clean_log(spark, folder, as_of, ACTIVITY_COLUMNS)
    known = features.point_in_time_features(clean).drop("user_id")
    rows = prepare.derive_label(features.add_calendar(clean)).join(known, "event_id")
    # A user's first event has no earlier one: ratios count as 0, the time since as negative.
    rows = rows.na.fill(-1, ["recency_seconds"]).na.fill(0, PRIOR_INPUTS)
    rows = prepare.assemble_features(rows, ["value", *TIME_INPUTS, *PRIOR_INPUTS]).select("event_id", "event_time", "label", "features")
    rows = materialize(spark, rows)
    scored = None
    for month in months:
        start = F.lit(month).cast("timestamp")
        earlier = rows.where(F.col("event_time") < start)
        tested = rows.where((F.col("event_time") >= start) & (F.col("event_time") < start + F.expr("INTERVAL 1 MONTH")))
        weights = materialize(spark, prepare.class_weights(earlier))
        if weights.count() == 2:
            part = training.score(training.fit_gbt(prepare.apply_class_weights(earlier, weights), settings), tested)
        else:
            share = earlier.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
            part = tested.withColumn("score", F.lit(share))
        part = part.select("event_id", F.lit(month).cast("date").alias("month"), "label", "score")
        scored = part if scored is None else scored.unionByName(part)
    scored = materialize(spark, scored)
    for row in evaluation.roc_auc(evaluation.curve(evaluation.score_histogram(scored, ["month"]), ["month"]), ["month"]).collect():
        logger.info("month %s: ROC AUC %s", row["month"], row["roc_auc"])
    return scored
