"""Jobs over logged predictions: curves, AUC, thresholds, reports, monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlab.operators import calibration
from eventlab.operators import evaluation as ev
from eventlab.session import output_path, use_job_settings
from eventlab.sources import sinks, tables, versioned


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return tables.prediction_log(spark, folder)


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions with score and label, each prediction id once."""
    return ev.prepare_scored(_predictions(spark, folder))


def _curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.curve(ev.score_histogram(scored_rows(spark, folder)))


def run_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """TPR and FPR of each run at every distinct logged score."""
    return ev.roc_curve(_curve(spark, folder))


def run_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each run's logged scores."""
    return ev.roc_auc(_curve(spark, folder))


def run_pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each run at every distinct logged score."""
    return ev.pr_curve(_curve(spark, folder))


def run_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise area under each run's precision-recall curve."""
    return ev.average_precision(_curve(spark, folder))


def run_youden_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the threshold with the largest TPR - FPR."""
    return ev.threshold_youden(_curve(spark, folder)).select("run_id", "threshold", "tpr", "fpr", "youden_j")


def run_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the threshold with the largest F1 of the purchase class."""
    return ev.threshold_f1(_curve(spark, folder)).select("run_id", "threshold", "precision", "recall", "f1")


def thresholded_predictions(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Each scored prediction turned into a 0/1 purchase prediction."""
    rows = ev.prepare_scored(_predictions(spark, folder), require_label=False)
    return ev.apply_threshold(rows, threshold).select("prediction_id", "run_id", "label", "score", "prediction")


def run_metrics_at_threshold(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy per run at a fixed threshold."""
    return ev.metrics_at_threshold(scored_rows(spark, folder), threshold)


def run_weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and support-weighted F1 of each run's most probable class."""
    return ev.weighted_metrics(scored_rows(spark, folder))


def run_confusion_matrix(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Counts per true and predicted class for each run."""
    return ev.confusion_matrix(scored_rows(spark, folder), threshold)


def run_classification_report(spark: SparkSession, folder: str,
                              threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support for each run."""
    return ev.classification_report(scored_rows(spark, folder), threshold)


def run_daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts per run, event date and score."""
    return ev.daily_outcomes(scored_rows(spark, folder))


def run_rolling_evaluation(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Metrics and AUC over every seven consecutive observed event dates of each run."""
    return ev.rolling_evaluation(scored_rows(spark, folder), threshold)


def run_youden_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted-tree evaluation step: AUC, Youden threshold and metrics there,
    plus accuracy and weighted F1 of the default prediction."""
    return ev.youden_evaluation(scored_rows(spark, folder))


def run_f1_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """The forest evaluation step: AUC, best-F1 threshold and the metrics there."""
    return ev.f1_evaluation(scored_rows(spark, folder))


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """All training runs side by side with their scored rows and quality figures."""
    runs = tables.model_runs(spark, folder).select("run_id", "trainer", "status")
    c = ev.curve(ev.score_histogram(scored_rows(spark, folder)))
    auc = ev.roc_auc(c).select("run_id", F.col("positives").alias("_pos"),
                               (F.col("positives") + F.col("negatives")).alias("_rows"), "roc_auc")
    ap = ev.average_precision(c)
    youden = ev.threshold_youden(c).select("run_id", F.col("threshold").alias("youden_threshold"))
    f1 = ev.threshold_f1(c).select("run_id", F.col("threshold").alias("f1_threshold"),
                                   F.col("f1").alias("best_f1"))
    figures = auc.join(ap, "run_id", "left").join(youden, "run_id", "left").join(f1, "run_id", "left")
    return runs.join(figures, "run_id", "left").select(
        "run_id", "trainer", "status",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("scored_rows"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("positives"),
        "roc_auc", "average_precision", "youden_threshold", "f1_threshold", "best_f1",
    )


def run_binned_roc_auc(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """Approximate AUC per run from a bounded number of score bins."""
    return ev.binned_roc_auc(scored_rows(spark, folder), bins)


def run_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Daily monitoring figures of each run's logged predictions."""
    return ev.score_distribution_by_day(_predictions(spark, folder))


def run_isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Isotonic map from each run's logged score to purchase probability."""
    return calibration.isotonic_by_score(scored_rows(spark, folder))


def write_run_evaluation_tables(spark: SparkSession, folder: str, out: str | None = None,
                                threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Write each run's class report and rolling metrics as tables partitioned by run.

    Rewriting a run replaces only that run's partition.  Returns the rows written
    per run and table, read back from what was stored.
    """
    out = out or output_path(spark, "evaluation-tables", folder)
    rows = scored_rows(spark, folder)
    written = {
        "class_report": sinks.write_partitioned(
            ev.classification_report(rows, threshold), f"{out}/class_report", ["run_id"]),
        "rolling_metrics": sinks.write_partitioned(
            ev.rolling_evaluation(rows, threshold), f"{out}/rolling_metrics", ["run_id"]),
    }
    counts = [
        spark.read.parquet(path).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))
        .select("run_id", F.lit(name).alias("table_name"), "rows_written")
        for name, path in written.items()
    ]
    # Every run with scored rows gets a row per table, zero when nothing was written.
    expected = rows.select("run_id").distinct().select(
        "run_id", F.explode(F.array(*[F.lit(n) for n in written])).alias("table_name")
    )
    stored = counts[0].unionByName(counts[1])
    return expected.join(stored, ["run_id", "table_name"], "left").select(
        "run_id", "table_name", F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written")
    )


def improved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Which finished runs enter the model registry: those whose best F1 beats every
    earlier registered run of their trainer, numbered per trainer."""
    f1 = run_f1_threshold(spark, folder).select("run_id", "f1")
    runs = tables.model_runs(spark, folder).join(f1, "run_id", "left")
    in_order = Window.partitionBy("trainer").orderBy("started_at", "run_id")
    eligible = F.when(F.col("status") == "finished", F.col("f1"))
    # The best registered F1 so far is the best eligible one: a run that was passed over was no better.
    best = F.max(eligible).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    registered = F.coalesce(eligible > F.coalesce(best, F.lit(-1.0)), F.lit(False))
    version = F.count_if(F.col("registered")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    return runs.withColumn("registered", registered).withColumn("version", F.when(F.col("registered"), version)) \
        .select("run_id", "trainer", "f1", "registered", "version")


def resolved_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The prediction log with pending labels filled in from the events they scored,
    written as the next version of the job's output."""
    use_job_settings(spark)
    resolved = ev.resolve_outcomes(tables.prediction_log(spark, folder), tables.event_log(spark, folder))
    return versioned.replace(resolved, out or output_path(spark, "resolved-predictions", folder))
