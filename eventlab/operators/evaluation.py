"""Evaluation of scored rows: curves, exact AUC, thresholds, reports, rolling windows.

Everything starts from the score histogram ``H``: one row per (group, score)
with positive and negative counts.  Curves are running totals of ``H`` by
descending score (bucketed, so a run with many distinct scores is spread over
many tasks), and every metric is an aggregate over ``H`` or the curve.  No
row-level data leaves the executors.

Inputs are tables with ``score`` (probability of class 1), ``label`` (1.0 or
0.0) and optional grouping columns such as ``run_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.functions.columns import normalize_text, ratio, zero_if_null_ratio
from eventlab.operators.cumulative import running_totals
from eventlab.operators.features import PURCHASE
from eventlab.session import checkpoint_root

DEFAULT_THRESHOLD = 0.5
# Scores are probabilities: running totals slice [0, 1] into equal buckets (no
# quantile pass); a value outside the range still lands in an ordered bucket.
SCORE_RANGE = (0.0, 1.0)
SCORE_BUCKETS = 1024
F1_EPSILON = 1e-8  # added to the F1 denominator when choosing a threshold
ROLLING_DAYS = 7


def prepare_scored(predictions: DataFrame, id_col: str = "prediction_id",
                   require_label: bool = True) -> DataFrame:
    """Drop rows without a score (and without a label unless told otherwise);
    rows repeated under one id count once."""
    cond = F.col("score").isNotNull()
    if require_label:
        cond = cond & F.col("label").isNotNull()
    rows = predictions.where(cond)
    return rows.dropDuplicates([id_col]) if id_col in predictions.columns else rows


def score_histogram(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """H: one row per (group, score) with ``positives`` and ``negatives``."""
    return scored.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
    )


def curve(hist: DataFrame, group_cols: Sequence[str] = ("run_id",),
          score_range: tuple[float, float] | None = SCORE_RANGE) -> DataFrame:
    """H with tp, fp (rows at or above the score) and the class totals P, N.

    ``score_range=None`` cuts buckets at quantiles instead, for scores of any range.
    """
    cum = running_totals(hist, "score", ["positives", "negatives"], group_cols,
                         descending=True, with_totals=True,
                         buckets=SCORE_BUCKETS if score_range else 64, key_range=score_range)
    return cum.select(
        *group_cols, "score", "positives", "negatives",
        F.col("cum_positives").alias("tp"), F.col("cum_negatives").alias("fp"),
        F.col("total_positives").alias("P"), F.col("total_negatives").alias("N"),
    )


def roc_curve(curve_df: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return curve_df.select(
        *group_cols, F.col("score").alias("threshold"), "tp", "fp",
        F.when(both, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(both, F.col("fp") / F.col("N")).alias("fpr"),
    )


def pr_curve(curve_df: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    return curve_df.select(
        *group_cols, F.col("score").alias("threshold"), "tp", "fp",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("P")).alias("recall"),
    )


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def roc_auc(curve_df: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked right, ties count half.

    Summed as exact integers: each score's negatives times (2 * positives
    strictly above + positives at the score), over 2 * P * N.
    """
    above = F.col("tp") - F.col("positives")
    pairs = _dec(F.col("negatives")) * (_dec(above) * 2 + _dec(F.col("positives")))
    agg = curve_df.groupBy(*group_cols).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(pairs).alias("_pairs2")
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        *group_cols, "positives", "negatives",
        F.when(both, F.col("_pairs2").cast("double")
               / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))
        .alias("roc_auc"),
    )


def average_precision(curve_df: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Step-wise area under the PR curve: sum of recall steps times precision."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return curve_df.groupBy(*group_cols).agg(
        F.first("P").alias("_P"), F.sum(F.col("positives") * precision).alias("_s")
    ).select(*group_cols, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def threshold_youden(curve_df: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Threshold maximising TPR - FPR, compared exactly as tp*N - fp*P; ties to the highest."""
    j = _dec(F.col("tp")) * _dec(F.col("N")) - _dec(F.col("fp")) * _dec(F.col("P"))
    best = (
        curve_df.where((F.col("P") > 0) & (F.col("N") > 0))
        .groupBy(*group_cols)
        .agg(F.max(F.struct(j.alias("j"), F.col("score").alias("threshold"), "tp", "fp", "P", "N",
                            "positives", "negatives")).alias("b"))
    )
    return best.select(*group_cols, "b.*").select(
        *group_cols, "threshold",
        (F.col("tp") / F.col("P")).alias("tpr"), (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P") - F.col("fp") / F.col("N")).alias("youden_j"),
        "tp", "fp", "P", "N",
    )


def threshold_f1(curve_df: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Threshold maximising 2PR / (P + R + 1e-8); ties to the lowest threshold."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.col("P")
    f1 = F.lit(2.0) * precision * recall / (precision + recall + F.lit(F1_EPSILON))
    best = (
        curve_df.where(F.col("P") > 0)
        .groupBy(*group_cols)
        .agg(F.max(F.struct(f1.alias("f1"), (-F.col("score")).alias("neg_threshold"),
                            precision.alias("precision"), recall.alias("recall"),
                            "tp", "fp", "P", "N")).alias("b"))
    )
    return best.select(*group_cols, "b.*").select(
        *group_cols, (-F.col("neg_threshold")).alias("threshold"), "precision", "recall", "f1",
        "tp", "fp", "P", "N",
    )


def apply_threshold(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return scored.withColumn("prediction", (F.col("score") >= F.lit(threshold)).cast("int"))


def confusion_counts(scored: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD,
                     group_cols: Sequence[str] = ("run_id",), strict: bool = False) -> DataFrame:
    """tp, fp, fn, tn per group; prediction 1 when score >= threshold (> when strict)."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = (F.col("score") > t) if strict else (F.col("score") >= t)
    pos = F.col("label") == 1.0
    neg = F.col("label") == 0.0
    return scored.groupBy(*group_cols).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & neg).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & neg).alias("tn"),
    )


def metrics_from_counts(counts: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Precision, recall, F1 of class 1 (0 on a zero denominator) and accuracy."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = zero_if_null_ratio(tp, tp + fp)
    recall = zero_if_null_ratio(tp, tp + fn)
    return counts.select(
        *group_cols, "tp", "fp", "fn", "tn",
        precision.alias("precision"), recall.alias("recall"),
    ).withColumns({
        "f1": zero_if_null_ratio(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")),
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
    })


def metrics_at_threshold(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                         group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    return metrics_from_counts(confusion_counts(scored, threshold, group_cols), group_cols)


def _class_scores(counts: DataFrame) -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def f1(p, r):
        return zero_if_null_ratio(2 * p * r, p + r)

    p1, r1 = zero_if_null_ratio(tp, tp + fp), zero_if_null_ratio(tp, tp + fn)
    p0, r0 = zero_if_null_ratio(tn, tn + fn), zero_if_null_ratio(tn, tn + fp)
    return {"p0": p0, "r0": r0, "f0": f1(p0, r0), "p1": p1, "r1": r1, "f1": f1(p1, r1),
            "s0": tn + fp, "s1": tp + fn, "n": tp + fp + fn + tn}


def weighted_metrics(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Accuracy and support-weighted F1 of the most probable class (score > 0.5)."""
    counts = confusion_counts(scored, DEFAULT_THRESHOLD, group_cols, strict=True)
    s = _class_scores(counts)
    return counts.select(
        *group_cols,
        ratio(F.col("tp") + F.col("tn"), s["n"]).alias("accuracy"),
        ((s["s0"] * s["f0"] + s["s1"] * s["f1"]) / s["n"]).alias("weighted_f1"),
    )


def confusion_matrix(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Four rows per group (label 0/1 by prediction 0/1), empty cells as 0."""
    counts = confusion_counts(scored, threshold, group_cols)
    cells = [(0.0, 0, "tn"), (0.0, 1, "fp"), (1.0, 0, "fn"), (1.0, 1, "tp")]
    return counts.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(c).alias("count"))
        for lab, pred, c in cells
    ])))


def classification_report(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                          group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy, macro and weighted rows."""
    counts = confusion_counts(scored, threshold, group_cols)
    s = _class_scores(counts)
    n = s["n"]
    acc = ratio(F.col("tp") + F.col("tn"), n)
    null = F.lit(None).cast("double")

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.cast("bigint").alias("support"))

    def weighted(a, b):
        return (s["s0"] * a + s["s1"] * b) / n

    rows = [
        row("0.0", s["p0"], s["r0"], s["f0"], s["s0"]),
        row("1.0", s["p1"], s["r1"], s["f1"], s["s1"]),
        row("accuracy", null, null, acc, n),
        row("macro avg", (s["p0"] + s["p1"]) / 2, (s["r0"] + s["r1"]) / 2, (s["f0"] + s["f1"]) / 2, n),
        row("weighted avg", weighted(s["p0"], s["p1"]), weighted(s["r0"], s["r1"]),
            weighted(s["f0"], s["f1"]), n),
    ]
    return counts.select(*group_cols, F.inline(F.array(*rows)))


def daily_outcomes(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """(group, event date, score) with class counts: the input of rolling evaluation."""
    return score_histogram(scored.withColumn("event_date", F.to_date("event_time")),
                           [*group_cols, "event_date"])


def rolling_windows(daily: DataFrame, group_cols: Sequence[str] = ("run_id",),
                    days: int = ROLLING_DAYS) -> DataFrame:
    """Map each daily histogram row to every window of ``days`` observed dates it belongs to.

    Window ``w`` (numbered by its last date's rank, from ``days`` on) pools the
    dates ranked ``w - days + 1`` to ``w``.  Ranking runs over the small table
    of distinct dates per group.
    """
    dates = daily.select(*group_cols, "event_date").distinct()
    order = Window.partitionBy(*group_cols).orderBy("event_date")
    ranked = dates.select(
        *group_cols, "event_date",
        F.row_number().over(order).alias("_rank"),
        F.lag("event_date", days - 1).over(order).alias("_first"),
        F.count(F.lit(1)).over(Window.partitionBy(*group_cols)).alias("_m"),
    )
    periods = ranked.where(F.col("_rank") >= days).select(
        *group_cols, F.col("_rank").alias("window"),
        F.concat(F.date_format("_first", "yyyy-MM-dd"), F.lit(" to "),
                 F.date_format("event_date", "yyyy-MM-dd")).alias("period"),
    )
    lo = F.greatest(F.col("_rank"), F.lit(days))
    hi = F.least(F.col("_rank") + (days - 1), F.col("_m"))
    member = daily.join(ranked.select(*group_cols, "event_date", "_rank", "_m"),
                        [*group_cols, "event_date"])
    member = member.withColumn(
        "window", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>")))
    ).drop("_rank", "_m")
    return member.join(periods, [*group_cols, "window"])


def rolling_evaluation(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                       group_cols: Sequence[str] = ("run_id",), days: int = ROLLING_DAYS) -> DataFrame:
    """Precision, recall, F1 at ``threshold`` and exact AUC over each run of ``days`` observed dates.

    The rows are read once, into a stored histogram of days and scores that all windows add
    up from.
    """
    checkpoint_root(scored.sparkSession)
    windows = rolling_windows(daily_outcomes(scored, group_cols).checkpoint(), group_cols, days)
    keys = [*group_cols, "window", "period"]
    hist = windows.groupBy(*keys, "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    ).checkpoint()
    at = F.col("score") >= F.lit(threshold)
    counts = hist.groupBy(*keys).agg(
        F.sum(F.when(at, F.col("positives")).otherwise(0)).alias("tp"),
        F.sum(F.when(at, F.col("negatives")).otherwise(0)).alias("fp"),
        F.sum(F.when(~at, F.col("positives")).otherwise(0)).alias("fn"),
        F.sum(F.when(~at, F.col("negatives")).otherwise(0)).alias("tn"),
    )
    metrics = metrics_from_counts(counts, keys)
    auc = roc_auc(curve(hist, keys), keys)
    return metrics.join(auc, keys).select(*group_cols, "period", "precision", "recall", "f1", "roc_auc")


def binned_roc_auc(scored: DataFrame, bins: int = 1000, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """AUC from ``bins`` equal-width score bins on [0, 1]; pairs within a bin count half.

    The per-group table has at most ``bins`` rows, so its window is bounded.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(*group_cols, b.alias("score")).agg(
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
    )
    desc = Window.partitionBy(*group_cols).orderBy(F.col("score").desc())
    cum = hist.withColumns({
        "tp": F.sum("positives").over(desc.rowsBetween(Window.unboundedPreceding, 0)),
        "fp": F.sum("negatives").over(desc.rowsBetween(Window.unboundedPreceding, 0)),
        "P": F.sum("positives").over(Window.partitionBy(*group_cols)),
        "N": F.sum("negatives").over(Window.partitionBy(*group_cols)),
    })
    return roc_auc(cum, group_cols).select(*group_cols, F.col("roc_auc").alias("roc_auc_approx"))


def score_distribution_by_day(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                              id_col: str = "prediction_id") -> DataFrame:
    """Daily volume, mean score, predicted-positive and observed-positive shares per run."""
    rows = predictions.dropDuplicates([id_col])
    agg = rows.groupBy("run_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("score").alias("scored"),
        F.count("label").alias("labelled"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") >= threshold).alias("_pred"),
        F.count_if(F.col("label") == 1.0).alias("_pos"),
    )
    return agg.select(
        "run_id", "event_date", "rows", "scored", "labelled", "mean_score",
        ratio(F.col("_pred"), F.col("scored")).alias("predicted_share"),
        ratio(F.col("_pos"), F.col("labelled")).alias("positive_share"),
    )


def _at_best(curve_df: DataFrame, best: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = best.select(
        *group_cols, "threshold", "tp", "fp",
        (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"),
    )
    return metrics_from_counts(counts.drop("threshold"), group_cols).join(
        counts.select(*group_cols, "threshold"), list(group_cols)
    )


def youden_evaluation(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """AUC, Youden threshold and the metrics there, plus accuracy and weighted F1
    of the most probable class, per group with both classes."""
    group_cols = list(group_cols)
    c = curve(score_histogram(scored, group_cols), group_cols)
    at = _at_best(c, threshold_youden(c, group_cols), group_cols)
    default = weighted_metrics(scored, group_cols).withColumnRenamed("accuracy", "default_accuracy")
    return (
        roc_auc(c, group_cols).select(*group_cols, "roc_auc").join(at, group_cols).join(default, group_cols)
        .select(*group_cols, "roc_auc", "threshold", "precision", "recall", "f1", "accuracy",
                "default_accuracy", "weighted_f1")
    )


def f1_evaluation(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """AUC, best-F1 threshold and the confusion counts and metrics there, per group with positives."""
    group_cols = list(group_cols)
    c = curve(score_histogram(scored, group_cols), group_cols)
    at = _at_best(c, threshold_f1(c, group_cols), group_cols)
    return roc_auc(c, group_cols).select(*group_cols, "roc_auc").join(at, group_cols).select(
        *group_cols, "roc_auc", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy"
    )


def resolve_outcomes(predictions: DataFrame, events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Each prediction once; a missing label becomes 1.0 if the scored event was a
    purchase, else 0.0, and stays missing when the event or its action is unknown."""
    once = predictions.dropDuplicates(["prediction_id"])
    outcome = events.where(F.col("action").isNotNull()).dropDuplicates(["event_id"]).select(
        "event_id", (normalize_text(F.col("action")) == purchase).cast("double").alias("_outcome"))
    pending = once.where(F.col("label").isNull()).join(outcome, "event_id", "left") \
        .withColumn("label", F.col("_outcome")).select(predictions.columns)
    return once.where(F.col("label").isNotNull()).unionByName(pending)
