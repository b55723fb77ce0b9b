"""One run from raw drop files to a model, its metrics and the report statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.operators import cleaning, evaluation, features, prepare, profile, sampling, training
from eventlab.operators.training import ForestSettings, GBTSettings
from eventlab.plans.events import DATA_AS_OF
from eventlab.plans.forest import fit_balanced, rebalance
from eventlab.session import checkpoint_root, use_job_settings
from eventlab.sources import drops, sinks


def raw_to_model(spark: SparkSession, drops_root: str, out: str, as_of: str = DATA_AS_OF,
                 settings: GBTSettings | ForestSettings = GBTSettings(), test_size: float = 0.2, seed: int = 42,
                 run_id: str = "end-to-end") -> DataFrame:
    """Land the drop files, clean with outlier removal, derive and write features,
    fit a model, evaluate held-out rows and summarise the feature table.  One row with
    every stage's figures.

    The settings decide the trainer: weighted boosted trees judged at the Youden threshold,
    or a rebalanced forest judged at the best-F1 threshold."""
    use_job_settings(spark)
    checkpoint_root(spark)
    landed, landed_rows = drops.ingest_drop_files(spark, drops_root, f"{out}/landed")
    clean = cleaning.clean_events(landed, as_of, tie_breakers=())
    # Landed lines carry no id; the cleaned key (user, time, action) is unique, so hash it.
    feats = features.event_features(clean, as_of).withColumn(
        "event_id", F.xxhash64("user_id", "event_time", "action")
    )
    sinks.write_parquet(feats, f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    rows = prepare.assemble_features(prepare.derive_label(table))
    rows = prepare.apply_class_weights(rows, prepare.class_weights(rows))
    rows = sampling.split_random(rows, test_size, seed).checkpoint(eager=True)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    if isinstance(settings, ForestSettings):
        model, evaluate = fit_balanced(rebalance(train, seed), settings), evaluation.f1_evaluation
    else:
        model, evaluate = training.fit_gbt(train, settings), evaluation.youden_evaluation
    training.save_with_signature(model, test, f"{out}/model")
    scored = training.score(model, test).select("event_id", "label", "score").withColumn("run_id", F.lit(run_id))
    metrics = evaluate(scored)
    counts = rows.agg(
        F.lit(landed_rows).cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return profile.beside(profile.beside(metrics, counts), profile.report_statistics(table))
