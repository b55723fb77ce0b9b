"""Jobs against their reference SQL (DuckDB) on the sf0.01 tables."""

import os

import pytest

from eventlab.plans import events as ev
from eventlab.plans import landing as la
from eventlab.plans import scores as sc
from eventlab.plans import training as tr
from eventlab.plans import sql
from tests.conftest import check_against_sql, data_dir

CASES = {
    "clean_event_log": (ev.clean_event_log, ["user_id", "event_time", "action"]),
    "event_feature_table": (ev.event_feature_table, ["event_id"]),
    "prior_activity_features": (ev.prior_activity_features, ["event_id"]),
    "cleaning_rule_audit": (ev.cleaning_rule_audit, ["step"]),
    "event_value_fences": (ev.event_value_fences, []),
    "dedup_event_log": (ev.dedup_event_log, ["user_id", "event_time", "action"]),
    "event_counts": (ev.event_counts, []),
    "event_value_description": (ev.event_value_description, []),
    "run_report_statistics": (ev.run_report_statistics, []),
    "daily_actions": (ev.daily_actions, ["event_date", "action"]),
    "arrival_delays": (ev.arrival_delays, ["received_date", "band"]),
    "user_lifetime": (ev.user_lifetime, ["user_id"]),
    "user_active_days": (ev.user_active_days, ["user_id"]),
    "user_value_ratios": (ev.user_value_ratios, ["user_id"]),
    "user_snapshot": (ev.user_snapshot, ["user_id"]),
    "segment_sizes": (ev.segment_sizes, ["user_segment"]),
    "segment_funnel": (ev.segment_funnel, ["user_segment"]),
    "purchase_rate_by_slot": (ev.purchase_rate_by_slot, ["day_of_week", "hour"]),
    "event_calendar": (ev.event_calendar, ["event_id"]),
    "rolling_week_activity": (ev.rolling_week_activity, ["event_id"]),
    "fill_event_defaults": (ev.fill_event_defaults, ["event_id", "received_at"]),
    "input_table_shapes": (ev.input_table_shapes, ["table_name"]),
    "run_roc_curve": (sc.run_roc_curve, ["run_id", "threshold"]),
    "run_pr_curve": (sc.run_pr_curve, ["run_id", "threshold"]),
    "run_roc_auc": (sc.run_roc_auc, ["run_id"]),
    "run_average_precision": (sc.run_average_precision, ["run_id"]),
    "run_youden_threshold": (sc.run_youden_threshold, ["run_id"]),
    "run_f1_threshold": (sc.run_f1_threshold, ["run_id"]),
    "run_metrics_at_threshold": (sc.run_metrics_at_threshold, ["run_id"]),
    "run_weighted_metrics": (sc.run_weighted_metrics, ["run_id"]),
    "run_confusion_matrix": (sc.run_confusion_matrix, ["run_id", "label", "prediction"]),
    "run_daily_outcomes": (sc.run_daily_outcomes, ["run_id", "event_date", "score"]),
    "run_rolling_evaluation": (sc.run_rolling_evaluation, ["run_id", "period"]),
    "run_score_distribution": (sc.run_score_distribution, ["run_id", "event_date"]),
    "thresholded_predictions": (sc.thresholded_predictions, ["prediction_id"]),
    "typed_landing_rows": (la.typed_landing_rows, ["file_name", "line_no", "user_id", "event_time", "action"]),
    "quarantined_lines": (la.quarantined_lines, ["file_name", "line_no", "event_time_text", "value_text", "reason"]),
    "feature_audit": (ev.feature_audit, ["column_name"]),
    "event_labels": (tr.event_labels, ["event_id"]),
    "label_class_weights": (tr.label_class_weights, ["label"]),
    "weighted_labels": (tr.weighted_labels, ["event_id"]),
    "user_visits": (ev.user_visits, ["user_id", "session_start"]),
    "model_input_drift": (ev.model_input_drift, ["run_id", "feature"]),
    "improved_runs": (sc.improved_runs, ["run_id"]),
    "resolved_predictions": (sc.resolved_predictions, ["prediction_id"]),
    "assembled_rows": (tr.assembled_rows, ["event_id"]),
}


def test_every_sql_file_is_checked():
    helpers = {"scored_rows", "score_curve"}
    assert set(sql.names()) - helpers == set(CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, key = CASES[name]
    check_against_sql(job(spark, folder), sql.load(name), folder, key)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, name):
    """The same comparison on the small tables with nulls, repeated rows and keys."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    job, key = CASES[name]
    check_against_sql(job(spark, folder), sql.load(name), folder, key)
