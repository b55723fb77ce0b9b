"""The bucketed running-totals primitive against a brute-force cumulative sum."""

import random

import pytest

from eventlab.operators.cumulative import running_totals


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("key_range", [None, (0.0, 1.0)])
def test_running_totals_match_brute_force(spark, descending, key_range):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 400, "b": 3, "c": 1}[g]
        keys = set()
        while len(keys) < n:
            # Made-up keys, mostly in [0, 1] with a few outside it.
            keys.add(round(rnd.uniform(-0.2, 1.2), 4))
        rows += [(g, k, rnd.randint(0, 5)) for k in keys]
    df = spark.createDataFrame(rows, "g string, k double, v long")
    out = running_totals(df, "k", ["v"], ["g"], descending=descending, buckets=16, with_totals=True,
                         key_range=key_range)
    got = {(r.g, r.k): (r.cum_v, r.total_v) for r in out.collect()}
    for g in ("a", "b", "c"):
        mine = [(k, v) for gg, k, v in rows if gg == g]
        total = sum(v for _, v in mine)
        for k, _ in mine:
            want = sum(v for kk, v in mine if (kk >= k if descending else kk <= k))
            assert got[(g, k)] == (want, total)


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(50)], "k double, v long")
    got = {r.k: r.cum_v for r in running_totals(df, "k", ["v"]).collect()}
    assert got == {float(i): i + 1 for i in range(50)}
