"""The nightly job against computing both states afresh, and forecasts that never look ahead."""

from pyspark.sql import functions as F

from eventlab.operators import features, forecast
from eventlab.plans.events import ACTIVITY_COLUMNS, materialized_clean_log
from tests.conftest import data_dir


def _by_user(events):
    out = {}
    for r in events.collect():
        out.setdefault(r.user_id, []).append(r)
    return out


def test_forecasts_use_the_past_only(spark):
    events = materialized_clean_log(spark, data_dir("sf0.01"), columns=ACTIVITY_COLUMNS)
    cutoff = "2025-11-01 00:00:00"
    rows = {r.user_id: r for r in forecast.forecast_user_revenue(events, cutoff).collect()}
    past = {r.user_id: r for r in forecast.forecast_user_revenue(events.where(F.col("event_time") < cutoff), cutoff).collect()}
    assert rows.keys() == past.keys()
    assert all(abs(rows[u].predicted_value - past[u].predicted_value) < 1e-9 and past[u].actual_value == 0 for u in rows)
    actual = [r.actual_value for r in rows.values()]
    mean = sum(actual) / len(actual)
    error = sum((r.predicted_value - r.actual_value) ** 2 for r in rows.values())
    assert error < 0.6 * sum((a - mean) ** 2 for a in actual)
    assert forecast.forecast_user_revenue(events.limit(0), cutoff).collect() == []
