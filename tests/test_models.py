"""Models, calibration and resampling on small made-up data with a planted signal."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest

from eventlab.operators import calibration


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: label depends on the first two inputs; the third is noise.
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        a, b, c = rnd.uniform(-2, 2), rnd.uniform(-2, 2), rnd.uniform(-2, 2)
        label = 1.0 if a + 0.5 * b + rnd.gauss(0, 0.3) > 1.0 else 0.0
        rows.append((i, label, [a, b, c], 1.0, "test" if i % 5 == 0 else "train"))
    return spark.createDataFrame(
        rows, "event_id long, label double, features array<double>, class_weight double, split string")


def test_isotonic_example_and_laws(spark):
    df = spark.createDataFrame([("r", .1, 0.0), ("r", .2, 1.0), ("r", .3, 0.0), ("r", .4, 1.0)],
                               "run_id string, score double, label double")
    got = {r.score: r.calibrated for r in calibration.isotonic_by_score(df).collect()}
    assert got == {.1: 0.0, .2: 0.5, .3: 0.5, .4: 1.0}
    rnd = random.Random(3)
    rows = [("a", round(rnd.random(), 2), float(rnd.random() < 0.4)) for _ in range(400)]
    fit = calibration.isotonic_by_score(spark.createDataFrame(rows, "run_id string, score double, label double"))
    pts = sorted((r.score, r.calibrated, r.rows, r.positives) for r in fit.collect())
    assert all(x[1] <= y[1] + 1e-12 for x, y in zip(pts, pts[1:]))
    mean = sum(c * n for _, c, n, _ in pts) / sum(n for *_, n, _ in pts)
    assert mean == pytest.approx(sum(p for *_, p in pts) / sum(n for *_, n, _ in pts))


def test_isotonic_fit_over_many_tasks_matches_one_fit(spark):
    # Made-up scores, sorted over many small tasks; one group is null.
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", None]), rnd.random() ** 3) for _ in range(3000)]
    rows = [(g, s, float(rnd.random() < s)) for g, s in rows]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    fit = calibration.isotonic_by_score(spark.createDataFrame(rows, "run_id string, score double, label double")).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(fit) == 3000
    for group in ("a", None):
        found = sorted((r.score, r.calibrated) for r in fit if r.run_id == group)
        labels = np.array([y for _, y in sorted((s, y) for g, s, y in rows if g == group)])
        assert np.allclose([c for _, c in found], calibration.pool_adjacent_violators(labels, np.ones(len(labels))))
