"""Operators on small tables built here, including odd rows (nulls, repeats, ties, gaps)."""

import datetime as dt
import math

import pytest

from eventlab.operators import cleaning, evaluation, features, prepare, profile, quantiles, sampling

AS_OF = "2024-02-01 00:00:00"


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up events: every field arrives as text, with bad values on purpose.
    rows = [
        (1, " U1 ", "2024-01-01 00:00:00", "Purchase ", "10"),
        (2, "u1", "2024-01-01 00:00:00", "purchase", "12"),
        (3, "u1", "2024-01-08 00:00:00.2", "view", "20"),
        (4, "u1", "2024-01-08 00:00:00.9", "add_to_cart", "30"),
        (5, "u1", "2024-01-08 00:00:01", "view", "5"),
        (6, "u2", "2024-01-06 23:59:59", "view", "0"),
        (7, "u2", "2024-01-07 00:00:00", "view", "0"),
        (8, "u3", "2021-01-01 12:00:00", "purchase", "15"),
        (9, None, "2024-01-02 00:00:00", "view", "1"),
        (10, "u4", "not-a-date", "view", "1"),
        (11, "u4", "2024-01-02 00:00:00", None, "1"),
        (12, "u4", "2024-01-03 00:00:00", "view", "abc"),
        (13, "u4", "2024-01-04 00:00:00", "view", "NaN"),
        (14, "u4", "2024-01-05 00:00:00", "view", "-1"),
        (15, "u4", "2024-01-06 00:00:00", "purchase", "1000"),
        (16, "u4", "2030-01-01 00:00:00", "view", "25"),
    ]
    return spark.createDataFrame(rows, "event_id long, user_id string, event_time string, action string, value string")


def test_enforce_schema_types_and_rejects(spark, dirty):
    typed = cleaning.enforce_schema(dirty)
    assert dict(typed.dtypes)["event_time"] == "timestamp"
    assert dict(typed.dtypes)["value"] == "double"
    got = {r.event_id: (r.event_time, r.value) for r in typed.collect()}
    assert got[10][0] is None and got[12][1] is None and math.isnan(got[13][1])
    with pytest.raises(ValueError):
        cleaning.enforce_schema(dirty.drop("value"))


def test_text_typing_shapes(spark):
    rows = [("2025-09-01T09:15:27Z", " 1e2"), ("01/09/2025 03:33", "+.5"), ("2025-09-01 00:00:00.123456", "5."),
            ("2025-02-30 00:00:00", "1,5"), ("2025-09-01 00:00:00Z", "inf")]
    df = cleaning.enforce_schema(spark.createDataFrame(
        [("u", t, "view", v) for t, v in rows], "user_id string, event_time string, action string, value string"))
    out = [(r.event_time, r.value) for r in df.collect()]
    assert out[0] == (dt.datetime(2025, 9, 1, 9, 15, 27), 100.0)
    assert out[1] == (None, 0.5)
    assert out[2] == (dt.datetime(2025, 9, 1, 0, 0, 0, 123456), 5.0)
    assert out[3] == (None, None)
    assert out[4] == (None, None)


def test_clean_events_fixture(spark, dirty):
    clean = cleaning.clean_events(dirty, AS_OF)
    kept = sorted(r.event_id for r in clean.collect())
    assert kept == [1, 3, 4, 5, 6, 7, 8]
    row1 = clean.where("event_id = 1").first()
    assert (row1.user_id, row1.action) == ("u1", "purchase")
    fences = cleaning.iqr_fences(cleaning.fence_rows(cleaning.enforce_schema(dirty))).first()
    assert (fences.q1, fences.q3, fences.lower_fence, fences.upper_fence) == (5.0, 25.0, -25.0, 55.0)


def test_cleaning_audit_counts_chain(spark, dirty):
    rows = cleaning.cleaning_audit(dirty, AS_OF).orderBy("step").collect()
    assert [r.rows_removed for r in rows] == [5, 1, 1, 1, 1, 0]
    for a, b in zip(rows, rows[1:]):
        assert b.rows_in == a.rows_in - a.rows_removed
    assert rows[-1].rows_in == 7


def test_event_features_fixture(spark, dirty):
    feats = features.event_features(cleaning.clean_events(dirty, AS_OF), AS_OF)
    got = {r.event_id: r for r in feats.collect()}
    expected = {  # day_of_week, week, total_value, total_events, purchases, roll_p, roll_v, roll_n, days, recency
        1: (2, 1, 65, 4, 1, 1, 10, 1, 2, 23.999988425925926),
        3: (2, 2, 65, 4, 1, 1, 60, 3, 2, 23.999988425925926),
        4: (2, 2, 65, 4, 1, 1, 60, 3, 2, 23.999988425925926),
        5: (2, 2, 65, 4, 1, 0, 55, 3, 2, 23.999988425925926),
        6: (7, 1, 0, 2, 0, 0, 0, 1, 2, 25.0),
        7: (1, 1, 0, 2, 0, 0, 0, 2, 2, 25.0),
        8: (6, 53, 15, 1, 1, 1, 15, 1, 1, 1125.5),
    }
    for k, e in expected.items():
        r = got[k]
        actual = (r.day_of_week, r.week_of_year, r.total_value, r.total_events, r.purchase_events,
                  r.rolling_purchase_7d, r.rolling_value_7d, r.rolling_events_7d, r.active_days)
        assert actual == e[:9], (k, actual)
        assert r.recency_days == pytest.approx(e[9], rel=1e-9)
    assert got[6].is_weekend == 1 and got[7].is_weekend == 1 and got[5].is_weekend == 0


def test_point_in_time_sees_only_earlier_seconds(spark, dirty):
    pit = {r.event_id: r for r in features.point_in_time_features(cleaning.clean_events(dirty, AS_OF)).collect()}
    assert pit[1].prior_events == 0 and pit[1].recency_seconds is None and pit[1].prior_purchase_ratio is None
    # Rows 3 and 4 share a second: neither sees the other.
    assert pit[3].prior_events == 1 and pit[4].prior_events == 1
    assert pit[5].prior_events == 3 and pit[5].rolling_events_7d == 2 and pit[5].recency_seconds == 1


def test_busy_days_are_summed_in_running_sums(spark, capsys):
    # One event every four seconds, on two days a week apart.
    rows = spark.range(43200).selectExpr("id AS event_id", "'u1' AS user_id", "'purchase' AS action", "1.0D AS value",
                                         "timestamp_seconds((id % 21600) * 4 + IF(id < 21600, 0, 604800)) AS event_time")
    got = features.point_in_time_features(rows)
    got.explain()
    # A frame that ends at the last row is added up anew for every row of the day.
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()
    # The frame of the second day starts inside the first one and leaves out as many events as it gains.
    later = got.where("event_id >= 21600").groupBy("rolling_events_7d", "rolling_value_7d").count().collect()
    assert [tuple(r) for r in later] == [(21600, 21600.0, 21600)]


def test_describe_and_quantiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "value double")
    q = quantiles.discrete_quantiles(df, "value", [0.25, 0.75]).first()
    assert (q.q0, q.q1) == (2.0, 6.0)
    d = profile.describe_value(df).first()
    assert (d.p25, d.p75) == (2.75, 6.25)
    empty = quantiles.discrete_quantiles(df.where("value < 0"), "value", [0.5]).first()
    assert empty.q0 is None


@pytest.fixture(scope="module")
def scored(spark):
    pairs = [(1, .9), (1, .8), (0, .7), (1, .6), (0, .6), (0, .4), (1, .3), (0, .2), (0, .15), (0, .1)]
    rows = [(i, "r", float(lab), s) for i, (lab, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "prediction_id long, run_id string, label double, score double")


def test_curve_auc_thresholds(spark, scored):
    c = evaluation.curve(evaluation.score_histogram(scored))
    pts = {r.score: (r.tp, r.fp) for r in c.collect()}
    assert pts[0.6] == (3, 2) and pts[0.1] == (4, 6)
    assert evaluation.roc_auc(c).first().roc_auc == pytest.approx(0.8125)
    assert evaluation.threshold_youden(c).first().threshold == 0.8
    f1 = evaluation.threshold_f1(c).first()
    assert f1.threshold == 0.3 and f1.f1 == pytest.approx(0.727273, abs=1e-6)
    assert evaluation.average_precision(c).first().average_precision == pytest.approx(0.792857, abs=1e-6)
    w = evaluation.weighted_metrics(scored).first()
    assert w.accuracy == pytest.approx(0.7) and w.weighted_f1 == pytest.approx(0.703030, abs=1e-6)


def test_auc_matches_pair_count_with_odd_rows(spark):
    # Made-up scores with heavy ties, one single-class run and a run with one row.
    import random

    rnd = random.Random(5)
    rows = [(i, "a", float(rnd.random() < 0.3), round(rnd.random(), 1)) for i in range(300)]
    rows += [(1000 + i, "b", 1.0, 0.5) for i in range(5)] + [(2000, "c", 0.0, 0.2)]
    df = spark.createDataFrame(rows, "prediction_id long, run_id string, label double, score double")
    got = {r.run_id: r.roc_auc for r in evaluation.roc_auc(evaluation.curve(evaluation.score_histogram(df))).collect()}
    a = [(lab, s) for _, run, lab, s in rows if run == "a"]
    pos = [s for lab, s in a if lab == 1.0]
    neg = [s for lab, s in a if lab == 0.0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got["a"] == pytest.approx(brute, rel=1e-12)
    assert got["b"] is None and got["c"] is None


def test_rolling_evaluation_with_date_gap(spark):
    days = [(1, 1, .9), (2, 1, .4), (3, 0, .6), (4, 0, .4), (5, 0, .2), (6, 0, .1), (10, 0, .3), (11, 0, .2), (12, 0, .7)]
    rows = [(i, "r", dt.datetime(2024, 1, d, 12), float(lab), s) for i, (d, lab, s) in enumerate(days)]
    df = spark.createDataFrame(rows, "prediction_id long, run_id string, event_time timestamp, label double, score double")
    out = {r.period: r for r in evaluation.rolling_evaluation(df).collect()}
    assert set(out) == {"2024-01-01 to 2024-01-10", "2024-01-02 to 2024-01-11", "2024-01-03 to 2024-01-12"}
    a = out["2024-01-01 to 2024-01-10"]
    assert (a.precision, a.recall, a.f1) == (0.5, 0.5, 0.5) and a.roc_auc == pytest.approx(0.85)
    assert out["2024-01-02 to 2024-01-11"].roc_auc == pytest.approx(0.75)
    assert out["2024-01-03 to 2024-01-12"].roc_auc is None


def test_report_and_matrix(spark, scored):
    rep = {r.row_name: r for r in evaluation.classification_report(scored).collect()}
    assert rep["accuracy"].support == 10 and rep["accuracy"].precision is None
    cm = {(r.label, r.prediction): r["count"] for r in evaluation.confusion_matrix(scored).collect()}
    assert sum(cm.values()) == 10 and len(cm) == 4


def test_class_weights_and_standardize(spark):
    df = spark.createDataFrame([(i, 1.0 if i < 2 else 0.0) for i in range(10)], "event_id long, label double")
    w = {r.label: (r.weight, r.balanced_weight) for r in prepare.class_weights(df).collect()}
    assert w == {0.0: (1.25, 0.625), 1.0: (5.0, 2.5)}
    odd = spark.createDataFrame([(1, 7.0)], "event_id long, label double")
    joined = prepare.apply_class_weights(odd, prepare.class_weights(df)).first()
    assert joined.class_weight == 1.0
    x = spark.createDataFrame([(i, 0.0, [float(v), 4.0]) for i, v in enumerate([1, 2, 3])],
                              "event_id long, label double, features array<double>")
    s = [r.scaled for r in prepare.standardize(x, size=2).orderBy("event_id").collect()]
    assert [round(v[0], 6) for v in s] == [-1.224745, 0.0, 1.224745] and all(v[1] == 0.0 for v in s)


def test_splits_and_folds(spark):
    rows = [(i, 1.0 if i % 7 == 0 else 0.0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "event_id long, label double")
    a = sampling.split_random(df, 0.2, 42).collect()
    b = sampling.split_random(df.repartition(5), 0.2, 42).collect()
    assert {r.event_id: r.split for r in a} == {r.event_id: r.split for r in b}
    share = sum(r.split == "test" for r in a) / len(a)
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / len(a))
    strat = sampling.split_stratified(df, "label", 0.2, 42).collect()
    n_test = sum(r.split == "test" for r in strat)
    assert n_test == math.ceil(0.2 * 2000)
    pos = sum(1 for r in strat if r.label == 1.0)
    pos_test = sum(1 for r in strat if r.label == 1.0 and r.split == "test")
    assert pos_test in (math.floor(0.2 * pos), math.ceil(0.2 * pos))
    folds = sampling.folds_stratified(df, 5, "label", 42).collect()
    for lab in (0.0, 1.0):
        sizes = [sum(1 for r in folds if r.label == lab and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert sampling.class_quotas([(0.0, 8), (1.0, 2)], 0.25) == {0.0: 2, 1.0: 1}


def test_segments_always_three(spark):
    df = spark.createDataFrame([("u1", "purchase")] * 3, "user_id string, action string")
    rows = {r.user_segment: r for r in features.user_segments(df).collect()}
    assert set(rows) == {0, 1, 2} and rows[0].users == 1 and rows[2].purchase_rate is None
