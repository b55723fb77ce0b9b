"""Running totals along an ordered key without funnelling a group into one task.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to a
single task; with one hot group that task holds a third of the data.  Here the
key range of each group is cut into buckets at approximate quantiles, each
bucket is summed on its own, bucket offsets come from a window over the small
table of bucket totals, and rows add their in-bucket running sum to their
bucket's offset.  Every task then holds about 1/buckets of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_rt_key"
_BUCKET = "_rt_bucket"
_CUTS = "_rt_cuts"
_ONE = "_rt_group"


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = False,
    buckets: int = 64,
    prefix: str = "cum_",
    with_totals: bool = False,
    key_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = sum of ``c`` over rows of the same group whose key
    comes at or before this row's key in the requested direction.

    ``df`` must hold one row per (group, key), as a histogram does, so ties of
    the key never arise.  With ``with_totals`` the group sums are added as
    ``total_ + c``.  When the key is spread evenly over a known ``key_range``
    (a hash draw, for example), buckets are equal slices of that range and no
    quantile pass is needed, so ``buckets`` can grow with the data.
    """
    group_cols = list(group_cols)
    key: Column = -F.col(order_col) if descending else F.col(order_col)
    keyed = df.withColumn(_KEY, key.cast("double"))
    single = not group_cols
    if single:
        keyed = keyed.withColumn(_ONE, F.lit(0))
        group_cols = [_ONE]

    if key_range is not None:
        lo, hi = key_range
        if descending:
            lo, hi = -hi, -lo
        width = (hi - lo) / buckets
        # Clamped at both ends, which keeps the bucket order monotone in the key.
        keyed = keyed.withColumn(
            _BUCKET,
            F.least(F.greatest(F.floor((F.col(_KEY) - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(buckets - 1))
            .cast("int"),
        )
    else:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = keyed.groupBy(*group_cols).agg(
            F.percentile_approx(_KEY, probs, 10 * buckets).alias(_CUTS)
        )
        # Without groups the cut table has one row, a proven bound for a broadcast;
        # with groups its size follows the group count, so adaptive execution
        # decides from the measured size.
        keyed = keyed.join(F.broadcast(cuts) if single else cuts, group_cols, "inner")
        keyed = keyed.withColumn(
            _BUCKET, F.size(F.filter(F.col(_CUTS), lambda c: c < F.col(_KEY)))
        ).drop(_CUTS)

    parts = group_cols + [_BUCKET]
    bucket_sums = keyed.groupBy(*parts).agg(*[F.sum(c).alias(c) for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_sums.select(
        *parts,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *(
            [F.sum(c).over(Window.partitionBy(*group_cols)).alias(f"total_{c}") for c in sum_cols]
            if with_totals
            else []
        ),
    )
    joined = keyed.join(offsets, parts, "inner")
    within = Window.partitionBy(*parts).orderBy(_KEY).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_off_{c}")).alias(prefix + c) for c in sum_cols],
        *([F.col(f"total_{c}") for c in sum_cols] if with_totals else []),
    )
    return out
