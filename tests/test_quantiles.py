"""Exact quantiles by selection against sorted lists."""

import random

import numpy as np
import pytest

from eventlab.operators import quantiles


@pytest.mark.parametrize("open_values", [5, 100, 50_000])
def test_values_at_ranks(spark, open_values):
    # Made-up values: many ties, a long tail, nulls.
    rng = random.Random(open_values)
    values = [float(rng.choice([0, 0, 0, round(rng.expovariate(0.01), 1), 5e9])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "v double")
    ranks = [0, 1, 700, 1500, 2250, 2998, 2999]
    n, found = quantiles.values_at(df, "v", lambda n: ranks, open_values)
    assert n == 3000 and found == {r: sorted(values)[r] for r in ranks}


def test_quantiles_follow_their_definitions(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.25, 0.3, 0.5, 0.75, 1.0]
    assert list(quantiles.interpolated_quantiles(df, "v", probs).first()) == pytest.approx(np.quantile(values, probs))
    assert list(quantiles.discrete_quantiles(df, "v", probs).first()) == list(np.quantile(values, probs, method="inverted_cdf"))
    assert list(quantiles.discrete_quantiles(df.limit(0), "v", probs).first()) == [None] * 6
    assert list(quantiles.interpolated_quantiles(df.limit(0), "v", probs).first()) == [None] * 6
