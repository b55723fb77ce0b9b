"""Whole jobs on the small tables: evaluation steps against plain Python, writing jobs
against their inputs, and model runs with small settings."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.operators import evaluation
from eventlab.plans import events, scores, training
from eventlab.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def scored(spark, small):
    """Scores and labels of every run, each prediction once."""
    out, seen = collections.defaultdict(list), set()
    for r in tables.prediction_log(spark, small).where("score is not null and label is not null").collect():
        if r.prediction_id not in seen:
            seen.add(r.prediction_id)
            out[r.run_id].append((r.score, r.label))
    return {run: np.array(rows) for run, rows in out.items()}


def _auc(rows):
    positive, negative = rows[rows[:, 1] == 1, 0], rows[rows[:, 1] == 0, 0]
    apart = positive[:, None] - negative[None, :]
    return ((apart > 0) + 0.5 * (apart == 0)).mean()


def _counts(rows, threshold):
    chosen, positive = rows[:, 0] >= threshold, rows[:, 1] == 1
    return (chosen & positive).sum(), (chosen & ~positive).sum(), (~chosen & positive).sum(), (~chosen & ~positive).sum()


def test_youden_evaluation(spark, small, scored):
    found = {r.run_id: r for r in scores.run_youden_evaluation(spark, small).collect()}
    assert found.keys() == scored.keys()
    for run, rows in scored.items():
        def gain(t):
            tp, fp, fn, tn = _counts(rows, t)
            return tp / (tp + fn) - fp / (fp + tn)

        r, best = found[run], max(gain(t) for t in set(rows[:, 0]))
        tp, fp, fn, tn = _counts(rows, r.threshold)
        assert r.roc_auc == pytest.approx(_auc(rows)) and gain(r.threshold) == pytest.approx(best)
        assert (r.precision, r.recall, r.accuracy) == pytest.approx((tp / (tp + fp), tp / (tp + fn), (tp + tn) / len(rows)))


def test_f1_evaluation_and_comparison(spark, small, scored):
    found = {r.run_id: r for r in scores.run_f1_evaluation(spark, small).collect()}
    compared = {r.run_id: r for r in scores.run_comparison(spark, small).collect()}
    assert compared.keys() == {r.run_id for r in tables.model_runs(spark, small).collect()}
    for run, rows in scored.items():
        f1 = lambda t: (lambda tp, fp, fn, tn: 2 * tp / (2 * tp + fp + fn))(*_counts(rows, t))
        r, c = found[run], compared[run]
        assert (r.tp, r.fp, r.fn, r.tn) == _counts(rows, r.threshold)
        assert f1(r.threshold) == pytest.approx(max(f1(t) for t in set(rows[:, 0])), abs=1e-6) and r.f1 == pytest.approx(f1(r.threshold))
        assert (c.scored_rows, c.positives) == (len(rows), rows[:, 1].sum())
        assert c.roc_auc == pytest.approx(_auc(rows)) and c.f1_threshold == r.threshold
    assert all(r.scored_rows == 0 and r.roc_auc is None for run, r in compared.items() if run not in scored)


def test_class_report_matches_its_definitions(spark, small, scored):
    found = {(r.run_id, r.row_name): r for r in scores.run_classification_report(spark, small).collect()}
    for run, rows in scored.items():
        tp, fp, fn, tn = _counts(rows, evaluation.DEFAULT_THRESHOLD)
        per_class = {"1.0": (tp, fp, fn), "0.0": (tn, fn, fp)}
        figures = {}
        for name, (hit, wrong, missed) in per_class.items():
            precision, recall = hit / max(hit + wrong, 1), hit / max(hit + missed, 1)
            figures[name] = (precision, recall, 2 * precision * recall / max(precision + recall, 1e-12), hit + missed)
            r = found[run, name]
            assert (r.precision, r.recall, r.f1_score if "f1_score" in r else r.f1, r.support) == pytest.approx(figures[name])
        r = found[run, "macro avg"]
        assert (r.precision, r.recall) == pytest.approx([np.mean([f[i] for f in figures.values()]) for i in (0, 1)])
        r = found[run, "weighted avg"]
        assert r.precision == pytest.approx(sum(f[0] * f[3] for f in figures.values()) / len(rows))


def test_approximate_figures_stay_near_the_exact_ones(spark, small, scored):
    for r in scores.run_binned_roc_auc(spark, small).collect():
        assert r.roc_auc_approx == pytest.approx(_auc(scored[r.run_id]), abs=0.01)
    clean = events.materialized_clean_log(spark, small)
    exact = {tuple(r) for r in clean.groupBy(F.to_date("event_time")).agg(F.countDistinct("user_id")).collect()}
    days = {r[0]: r[1] for r in events.daily_active_users_approx(spark, small).collect()}
    assert days.keys() == {d for d, _ in exact} and all(abs(days[d] - n) <= max(1, 0.1 * n) for d, n in exact)
    values = collections.defaultdict(list)
    for r in clean.collect():
        values[r.action].append(r.value)
    for r in events.value_quantiles_approx(spark, small).collect():
        for p, q in zip((0.5, 0.9, 0.99), [x for x in r if isinstance(x, float)]):
            mine = np.sort(values[r.action])
            slack = max(0.01 * len(mine), 1)
            assert np.searchsorted(mine, q, "left") - slack <= p * len(mine) <= np.searchsorted(mine, q, "right") + slack
    fences = events.approx_event_value_fences(spark, small).first()
    assert fences.q1 <= fences.q3 and fences.upper_fence == pytest.approx(fences.q3 + 1.5 * (fences.q3 - fences.q1))


def test_training_rows_are_weighted_before_the_split(spark, small):
    rows = training.training_rows(spark, small).select("event_id", "label", "class_weight", "features", "split").collect()
    n = collections.Counter(r.label for r in rows)
    assert all(r.class_weight == pytest.approx(len(rows) / n[r.label]) and len(r.features) == 18 for r in rows)
    assert 0.1 < sum(r.split == "test" for r in rows) / len(rows) < 0.3


def _held_out(scored, test_ids):
    rows = scored.collect()
    assert sorted(r.event_id for r in rows) == sorted(test_ids) and all(0 <= r.score <= 1 for r in rows)


def test_calibration_of_every_run_matches_the_min_max_formula(spark, small, scored):
    got = collections.defaultdict(list)
    for r in scores.run_isotonic_calibration(spark, small).collect():
        got[r.run_id].append((r.score, r.rows, r.positives, r.calibrated))
    assert set(got) == set(scored)
    for run, rows in scored.items():
        found = np.array(sorted(got[run]), float)
        values, place = np.unique(rows[:, 0], return_inverse=True)
        n, positive = np.bincount(place), np.bincount(place, rows[:, 1] == 1)
        assert np.allclose(found[:, :3], np.column_stack([values, n, positive]))
        # The fit at i is the largest, over starts up to i, of the smallest mean that ends at i or later.
        n, positive = (np.concatenate([[0], np.cumsum(x)]) for x in (n, positive))
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = (positive[None, 1:] - positive[:-1, None]) / (n[None, 1:] - n[:-1, None])
        mean = np.where(np.tri(len(values), k=-1, dtype=bool), np.inf, mean)
        least = np.minimum.accumulate(mean[:, ::-1], axis=1)[:, ::-1]
        expected = np.where(np.tri(len(values), k=-1, dtype=bool), -np.inf, least).max(axis=0)
        assert np.allclose(found[:, 3], expected)


def test_folds_hold_every_event_once_and_equal_shares(spark, small):
    labelled = {r.event_id: r.label for r in training.event_labels(spark, small).select("event_id", "label").collect()}
    rows = training.stratified_folds(spark, small, k=5).collect()
    assert len(rows) == len(labelled) and {r.event_id: r.label for r in rows} == labelled
    sizes = collections.Counter((r.label, r.fold) for r in rows)
    for label in set(labelled.values()):
        of_label = [sizes[label, fold] for fold in {r.fold for r in rows}]
        assert len(of_label) == 5 and max(of_label) - min(of_label) <= 1


def test_standardized_inputs_have_mean_zero_and_deviation_one(spark, small):
    raw = {r.event_id: r.features for r in training.assembled_rows(spark, small).collect()}
    rows = training.standardized_rows(spark, small).collect()
    before = np.array([list(raw[r.event_id]) for r in rows], float)
    after = np.array([list(r.scaled) for r in rows], float)
    spread = before.std(axis=0)
    assert np.allclose(after, (before - before.mean(axis=0)) / np.where(spread > 0, spread, 1.0), atol=1e-6)


def test_class_weights_do_not_compute_the_features_again(spark, folder):
    def joins(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    # One more join attaches the weights.
    assert joins(training.training_rows(spark, folder)) <= joins(events.event_feature_table(spark, folder)) + 1


def test_retrained_run_scores_features_computed_once(spark, small):
    later = training.retrain_logged_run(spark, small)
    assert "Join " not in later._jdf.queryExecution().optimizedPlan().toString()
    assert later.count() > 0
