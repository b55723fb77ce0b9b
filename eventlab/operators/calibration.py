"""Isotonic calibration: a non-decreasing map from score to probability.

The fit works on the score histogram (one row per group and distinct score,
with row and positive counts), so its size is the number of distinct scores,
not the number of rows.  Each group is solved by pool-adjacent-violators in a
grouped pandas function; Spark spreads the groups over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.session import checkpoint_root


def pool_adjacent_violators(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted least-squares non-decreasing fit of ``y`` (already ordered by x)."""
    means: list[float] = []
    weights: list[float] = []
    sizes: list[int] = []
    for yi, wi in zip(y.astype(float), w.astype(float)):
        means.append(yi)
        weights.append(wi)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            m2, w2, s2 = means.pop(), weights.pop(), sizes.pop()
            total = weights[-1] + w2
            means[-1] = (means[-1] * weights[-1] + m2 * w2) / total
            weights[-1] = total
            sizes[-1] += s2
    return np.repeat(np.array(means), np.array(sizes, dtype=int))


def _pool(frames: Iterator[pd.DataFrame], groups: list[str]) -> Iterator[pd.DataFrame]:
    """Pool neighbouring scores of each group inside every batch of sorted rows; ``block`` is
    the first score of the pool that a score went to."""
    for frame in frames:
        frame["block"] = frame["score"]
        for _, rows in frame.groupby(groups, dropna=False, sort=False) if groups else [(None, frame)]:
            means = pool_adjacent_violators(rows["positives"].to_numpy(float) / rows["rows"], rows["rows"].to_numpy(float))
            starts = np.flatnonzero(np.diff(means, prepend=-1.0))
            frame.loc[rows.index, "block"] = np.repeat(rows["score"].to_numpy()[starts], np.diff(np.append(starts, len(rows))))
        yield frame


def _fit_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("block", kind="mergesort")
    rows = pdf["_rows"].to_numpy(dtype=float)
    return pdf.assign(calibrated=np.clip(pool_adjacent_violators(pdf["_positives"].to_numpy(float) / rows, rows), 0.0, 1.0))


def isotonic_by_score(scored: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group and distinct score: rows, positives and the calibrated probability.

    Scores that must share a value within a stretch also share one in the whole fit, so the
    histogram is pooled stretch by stretch, sorted over all tasks.  Only the pools of a group
    are then fitted together.
    """
    checkpoint_root(scored.sparkSession)
    group_cols = list(group_cols)
    hist = scored.groupBy(*group_cols, "score").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("positives")
    )
    kinds = "".join(f"{c} {hist.schema[c].dataType.simpleString()}, " for c in group_cols)
    pooled = hist.withColumn("score", F.col("score").cast("double")).repartitionByRange(*group_cols, "score") \
        .sortWithinPartitions(*group_cols, "score") \
        .mapInPandas(lambda frames: _pool(frames, group_cols), f"{kinds}score double, rows bigint, positives bigint, block double").checkpoint()
    blocks = pooled.groupBy(*group_cols, "block").agg(F.sum("rows").alias("_rows"), F.sum("positives").alias("_positives"))
    fitted = blocks.groupBy(*group_cols).applyInPandas(
        _fit_blocks, f"{kinds}block double, _rows bigint, _positives bigint, calibrated double").drop("_rows", "_positives")
    same = [pooled[c].eqNullSafe(fitted[c]) for c in [*group_cols, "block"]]
    return pooled.join(fitted, reduce(lambda a, b: a & b, same)).select(
        *[pooled[c] for c in [*group_cols, "score", "rows", "positives"]], "calibrated")
