"""Exact and approximate quantiles of a numeric column.

Exact quantiles are found by selection.  Rows collapse to a histogram of distinct values, whose
range is cut into 64 parts of about as many values each.  The parts' row counts say which part
holds the wanted rank; only that one is opened, and cut again while it is large.  So values are
put in order only inside small parts, however many there are.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.session import checkpoint_root

PARTS = 64
# Distinct values that are put in order together.
OPEN_VALUES = 50_000


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct non-null value with its row count ``n``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def _inside(col: str, low: float | None, high: float | None) -> Column:
    above = F.lit(True) if low is None else F.col(col) > low
    return above if high is None else above & (F.col(col) <= high)


def values_at(df: DataFrame, col: str, ranks_of: Callable[[int], Sequence[int]],
              open_values: int = OPEN_VALUES) -> tuple[int, dict[int, float]]:
    """Number of non-null rows, and the values at some ranks (from 0) of their sorted order.

    ``ranks_of`` gets the number of rows and names the ranks.  Only part boundaries, counts
    and the values found reach the Spark driver.
    """
    checkpoint_root(df.sparkSession)
    hist = value_histogram(df, col).checkpoint()
    size, n = hist.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    wanted = sorted(set(ranks_of(n))) if n else []
    # Parts that hold wanted ranks: (above, up to, rows before, distinct values, ranks).
    closed, opened = [(None, None, 0, size, wanted)] if wanted else [], []
    while closed:
        low, high, before, size, ranks = closed.pop()
        if size <= open_values:
            opened.append((low, high, before, ranks))
            continue
        rows = hist.where(_inside(col, low, high))
        cuts = sorted(set(rows.agg(F.percentile_approx(col, [i / PARTS for i in range(1, PARTS)], 100 * PARTS)).first()[0]))
        part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(col)))
        counts = {r[0]: (r[1], r[2]) for r in rows.groupBy(part).agg(F.count("*"), F.sum("n")).collect()}
        ends = [low, *cuts, high]
        for i in range(len(cuts) + 1):
            values, n_rows = counts.get(i, (0, 0))
            held = ranks[bisect.bisect_left(ranks, before):bisect.bisect_left(ranks, before + n_rows)]
            if held:
                closed.append((ends[i], ends[i + 1], before, values, held))
            before += n_rows
    found = {}
    if opened:
        asked = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(before).alias("before"), F.array(*map(F.lit, ranks)).alias("ranks"),
                                   _inside(col, low, high).alias("inside")) for i, (low, high, before, ranks) in enumerate(opened)])
        rows = hist.select(col, "n", F.explode(F.filter(asked, lambda p: p["inside"])).alias("p"))
        last = F.col("p.before") + F.sum("n").over(Window.partitionBy("p.part").orderBy(col))
        rows = rows.withColumn("_last", last).select(col, F.explode(F.filter(
            "p.ranks", lambda r: (r < F.col("_last")) & (r >= F.col("_last") - F.col("n")))).alias("rank"))
        found = {r["rank"]: r[col] for r in rows.collect()}
    return n, found


def discrete_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row: for each p, the smallest value with at least p of the rows at or below it.

    Columns are named ``q0``, ``q1``... in the order of ``probs``; all null on empty input.
    """
    shares = [Fraction(p).limit_denominator(1_000_000) for p in probs]

    def ranks(n: int) -> list[int]:
        return [max(math.ceil(n * share), 1) - 1 for share in shares]

    n, found = values_at(df, col, ranks)
    kind = df.schema[col].dataType.simpleString()
    return df.sparkSession.createDataFrame([tuple(found.get(r) for r in ranks(n))], ", ".join(f"q{i} {kind}" for i in range(len(probs))))


def interpolated_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row: linearly interpolated quantiles at position p*(n-1) of the sorted values."""

    def ranks(n: int) -> list[int]:
        return [r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))]

    n, found = values_at(df, col, ranks)
    row = []
    for p in probs:
        at = p * (n - 1)
        low, high = found.get(math.floor(at)), found.get(math.ceil(at))
        row.append(None if low is None else float(low + (at - math.floor(at)) * (high - low)))
    return df.sparkSession.createDataFrame([tuple(row)], ", ".join(f"q{i} double" for i in range(len(probs))))


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], relative_error: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch, rank error below ``relative_error``.

    The sketch is built per partition and merged, so memory is bounded by the
    accuracy, not by the data.  The accuracy is set with a safety factor of two.
    """
    accuracy = max(1, math.ceil(2.0 / relative_error))
    agg = F.percentile_approx(F.col(col), list(probs), accuracy).alias("_q")
    grouped = df.where(F.col(col).isNotNull())
    out = (grouped.groupBy(*group_cols) if group_cols else grouped.groupBy()).agg(agg)
    return out.select(*group_cols, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
