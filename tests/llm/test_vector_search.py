"""Exact vector search against scoring all pairs in plain Python."""

import math

import numpy as np
from pyspark.sql import functions as F

from eventlab.llm import vector_search


def _all_pairs(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q in {i for i, _ in whole if i % 10 == 0}:
        vector = min(v for i, v in whole if i == q)
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in whole if i != q and len(v) == len(vector))
        out[q] = [(i, -s) for s, i in scored[:k]]
    return {q: found for q, found in out.items() if found}


def _found(spark, rows, k, kind="float"):
    table = spark.createDataFrame([(i, v, "x", 1.0) for i, v in rows], f"vec_id long, embedding array<{kind}>, rank string, score double")
    out = {}
    for r in sorted(vector_search.top_k(table, F.col("vec_id") % 10 == 0, k).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_search_equals_all_pairs(spark):
    draw = np.random.default_rng(1)
    # Whole sixteenths, so that scores tie often; groups lie apart, so that blocks are skipped.
    centres = draw.integers(-16, 16, (6, 8))
    rows = [(i, [float(x) / 16 for x in centres[i * 6 // 3000] + draw.integers(-2, 3, 8)]) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(500)]
    assert _found(spark, rows, 10) == _all_pairs(rows, 10)


def test_search_on_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [0.5, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [1.0, 2.0, 3.0]), (10, [1.0, 1.0, 1.0]), (20, []), (30, [1e9, -1e9, 3.0]), (7, [-0.0003, 0.5])]
    assert _found(spark, rows, 3, "double") == _all_pairs(rows, 3)
    assert _found(spark, rows[:1], 3) == {}
    assert _found(spark, [], 3) == {}


def test_blocks_below_the_bound_are_left_out():
    near, far = np.full((4, 2), 9.0), np.full((4, 2), 1.0)
    block = lambda ids, v: (np.array(ids).tobytes(), v.tobytes(), v.max(0).tobytes(), v.min(0).tobytes())
    best = vector_search._Best(2, np.array([0]).tobytes(), np.ones((1, 2)).tobytes(), 2)
    scored, score = [], best._score
    best._score = lambda rows, ids, vectors: (scored.append(np.frombuffer(ids, np.int64)[0]), score(rows, ids, vectors))
    best.search([block([1, 2, 3, 4], far), block([5, 6, 7, 8], near)])
    assert scored == [5] and best.found.tolist() == [[5, 6]] and best.scores.tolist() == [[18, 18]]
