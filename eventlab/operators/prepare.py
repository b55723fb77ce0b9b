"""Training-row preparation: labels, class weights, feature arrays, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlab.operators.features import PURCHASE

# The model inputs, in their configured order.
MODEL_FEATURES = [
    "value", "hour", "day_of_week", "day_of_month", "week_of_year", "month", "is_weekend",
    "total_value", "total_events", "purchase_events", "purchase_ratio", "avg_events_per_day",
    "recency_days", "rolling_purchase_7d", "rolling_value_7d", "rolling_events_7d",
    "rolling_avg_value_7d", "user_segment",
]


def derive_label(df: DataFrame, purchase: str = PURCHASE, label_col: str = "label") -> DataFrame:
    """1.0 for a purchase, else 0.0; an existing label column is kept as it is."""
    if label_col in df.columns:
        return df
    return df.withColumn(label_col, F.when(F.col("action") == purchase, 1.0).otherwise(0.0))


def class_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """One row per class: rows, weight n / n_c and balanced weight n / (k * n_c)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # one row per class: a tiny table
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(
        label_col, "rows",
        (n / F.col("rows")).alias("weight"),
        (n / (k * F.col("rows"))).alias("balanced_weight"),
    )


def apply_class_weights(df: DataFrame, weights: DataFrame, label_col: str = "label",
                        weight_col: str = "weight", out_col: str = "class_weight") -> DataFrame:
    """Attach each row's class weight; a label missing from the table gets 1.0.

    The weight table has one row per class, a proven bound for a broadcast.
    """
    w = weights.select(F.col(label_col).alias("_wl"), F.col(weight_col).alias("_w"))
    joined = df.join(F.broadcast(w), F.col(label_col).eqNullSafe(F.col("_wl")), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_w"), F.lit(1.0))).drop("_wl", "_w")


def assemble_features(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, out_col: str = "features") -> DataFrame:
    """The model inputs, in order, as one array of doubles."""
    return df.withColumn(out_col, F.array(*[F.col(c).cast("double") for c in features]))


def fit_standardizer(df: DataFrame, col: str = "features", size: int | None = None) -> tuple[list[float], list[float]]:
    """Per-position mean and population standard deviation in one aggregate.

    Only the 2 * size numbers (model parameters) reach the Spark driver.
    """
    size = size or len(MODEL_FEATURES)
    aggs = []
    for i in range(size):
        x = F.col(col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(size)]
    sds = [row[f"s{i}"] if row[f"s{i}"] is not None else 0.0 for i in range(size)]
    return means, sds


def apply_standardizer(df: DataFrame, means: Sequence[float], sds: Sequence[float],
                       col: str = "features", out_col: str = "scaled") -> DataFrame:
    """(x - mean) / sd per position; x - mean where sd is 0."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in sds])
    scaled = F.transform(
        F.col(col),
        lambda x, i: F.when(s[i] == 0.0, x - m[i]).otherwise((x - m[i]) / s[i]),
    )
    return df.withColumn(out_col, scaled)


def standardize(df: DataFrame, col: str = "features", out_col: str = "scaled",
                size: int | None = None) -> DataFrame:
    """Fit on the rows given and transform them; ``size`` is the array length."""
    means, sds = fit_standardizer(df, col, size)
    return apply_standardizer(df, means, sds, col, out_col)
