"""Seeded, partition-independent splits and folds.

Every draw is a hash of (seed, row id), so membership depends only on the seed
and the id — never on row order, partitioning or retries of a lost task.
Stratified variants need each row's rank inside its class by that hash; the
rank comes from bucketed running totals, so the majority class is not funnelled
through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.operators.cumulative import running_totals

_TWO_53 = float(1 << 53)


def uniform_draw(seed: int, id_col: str) -> Column:
    """A repeatable draw in [0, 1) from the seed and the row id."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.col(id_col)), F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def split_random(df: DataFrame, test_size: float = 0.2, seed: int = 42, id_col: str = "event_id",
                 split_col: str = "split") -> DataFrame:
    """Each row independently 'test' with probability ``test_size``, else 'train'."""
    return df.withColumn(
        split_col, F.when(uniform_draw(seed, id_col) < F.lit(test_size), "test").otherwise("train")
    )


def at_most(df: DataFrame, rows: int, seed: int = 42, id_col: str = "event_id") -> DataFrame:
    """All rows, or about ``rows`` of them drawn by a hash of their id if there are more."""
    n = df.count()
    # A draw of its own: splits and folds already use the one of the seed itself.
    return df if n <= rows else df.where(uniform_draw(seed + 1, id_col) < rows / n)


# Equal slices of the draw's range used for the running count: the slice table
# (classes x slices) stays small, and each slice holds 1/65536 of a class.
RANK_SLICES = 1 << 16


def rank_in_class(df: DataFrame, class_cols: Sequence[str], seed: int, id_col: str = "event_id") -> DataFrame:
    """Add ``_rank`` (1-based order of the seeded draw inside the class, ties by id)
    and ``_class_rows`` (rows in the class).

    The draw is uniform on [0, 2^53), so the running count uses RANK_SLICES equal
    slices of that range; no quantile pass and no count of the input are needed.
    """
    class_cols = list(class_cols)
    keyed = df.withColumn("_draw", F.pmod(F.xxhash64(F.lit(int(seed)), F.col(id_col)), F.lit(1 << 53)))
    hist = keyed.groupBy(*class_cols, "_draw").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(hist, "_draw", ["_n"], class_cols, with_totals=True, buckets=RANK_SLICES,
                         key_range=(0.0, float(1 << 53)))
    tie = Window.partitionBy(*class_cols, "_draw").orderBy(id_col)
    return (
        keyed.join(cum, [*class_cols, "_draw"])
        .withColumn("_rank", F.col("cum__n") - F.col("_n") + F.row_number().over(tie))
        .withColumnRenamed("total__n", "_class_rows")
        .drop("_draw", "_n", "cum__n")
    )


def class_quotas(class_counts: list[tuple[object, int]], test_size: float) -> dict[object, int]:
    """Test rows per class: floor of the share, extra rows to the largest remainders,
    so the total is ceil(test_size * n)."""
    n = sum(c for _, c in class_counts)
    total = math.ceil(test_size * n - 1e-12)
    exact = {k: test_size * c for k, c in class_counts}
    quotas = {k: math.floor(v + 1e-12) for k, v in exact.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), str(k)))
    for k in by_remainder[:max(left, 0)]:
        quotas[k] += 1
    return quotas


def split_stratified(df: DataFrame, label_col: str = "label", test_size: float = 0.2, seed: int = 42,
                     id_col: str = "event_id", split_col: str = "split") -> DataFrame:
    """Exactly ceil(test_size * n) test rows, shared out per class by largest remainder.

    Class counts (one number per class) are the only values brought to the Spark driver.
    """
    counts = [(r[0], r[1]) for r in df.groupBy(label_col).count().collect()]
    quotas = class_quotas(counts, test_size)
    quota = F.lit(0)
    for k, q in quotas.items():
        quota = F.when(F.col(label_col).eqNullSafe(F.lit(k)), F.lit(q)).otherwise(quota)
    ranked = rank_in_class(df, [label_col], seed, id_col)
    return ranked.withColumn(split_col, F.when(F.col("_rank") <= quota, "test").otherwise("train")) \
        .drop("_rank", "_class_rows")


def folds_stratified(df: DataFrame, k: int = 5, label_col: str = "label", seed: int = 42,
                     id_col: str = "event_id", fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 by the rank inside the class, so class counts per fold differ by at most one."""
    ranked = rank_in_class(df, [label_col], seed, id_col)
    return ranked.withColumn(fold_col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")) \
        .drop("_rank", "_class_rows")
