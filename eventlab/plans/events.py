"""Jobs over the raw event log: cleaning, profiles, features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.operators import cleaning, drift, features, forecast, profile, sessions
from eventlab.session import checkpoint_root, use_job_settings
from eventlab.sources import tables

# Reference time of the event tables: activity ends at the start of December 2025.
DATA_AS_OF = "2025-12-01 00:00:00"
# What the trailing-window features are computed from.
ACTIVITY_COLUMNS = ("event_id", "user_id", "event_time", "action", "value")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_job_settings(spark)
    return tables.event_log(spark, folder)


def clean_event_log(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF,
                    handle_outliers: bool = True) -> DataFrame:
    """The event log with every cleaning rule applied, outlier fences included."""
    return cleaning.clean_events(_events(spark, folder), as_of, handle_outliers=handle_outliers)


def materialized_clean_log(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF,
                           columns: Sequence[str] = ("*",)) -> DataFrame:
    """Clean events computed once and stored in the checkpoint folder, for jobs
    that read them more than once (lineage cut, no repeated dedup shuffle)."""
    checkpoint_root(spark)
    return clean_event_log(spark, folder, as_of).select(*columns).checkpoint(eager=True)


def dedup_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """One event per normalised (user, time, action): lowest value, then lowest event id."""
    df = _events(spark, folder).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("action").isNotNull()
    )
    return cleaning.dedup_events(cleaning.normalize_strings(df))


def fill_event_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with missing values set to 0.0 and missing actions to 'unknown'."""
    return cleaning.fill_defaults(_events(spark, folder))


def event_value_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interquartile fences of event value over the rows cleaning measures them on."""
    return cleaning.iqr_fences(cleaning.fence_rows(_events(spark, folder)))


def approx_event_value_fences(spark: SparkSession, folder: str, relative_error: float = 0.05) -> DataFrame:
    """Interquartile fences from a quantile sketch with the given rank error."""
    return cleaning.iqr_fences(cleaning.fence_rows(_events(spark, folder)), relative_error=relative_error)


def cleaning_rule_audit(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """How many raw events each cleaning rule removes, in rule order."""
    return cleaning.cleaning_audit(_events(spark, folder), as_of)


def event_feature_table(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Clean events with the calendar, lifetime and trailing seven-day columns."""
    return features.event_features(materialized_clean_log(spark, folder, as_of), as_of)


def event_calendar(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Calendar columns of each clean event."""
    clean = clean_event_log(spark, folder, as_of)
    return features.add_calendar(clean).select("event_id", *features.CALENDAR_COLUMNS)


def rolling_week_activity(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Trailing seven-day purchases, value and events for each clean event."""
    return features.rolling_activity(materialized_clean_log(spark, folder, as_of, ACTIVITY_COLUMNS))


def prior_activity_features(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Leak-free features from strictly earlier seconds of the same user."""
    return features.point_in_time_features(materialized_clean_log(spark, folder, as_of, ACTIVITY_COLUMNS))


def user_active_days(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Distinct active UTC dates per user."""
    return features.active_days(clean_event_log(spark, folder, as_of))


def user_lifetime(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Per-user lifetime totals and ratios."""
    return features.user_lifetime_stats(clean_event_log(spark, folder, as_of))


def user_value_ratios(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Per-user value ratios from the lifetime totals."""
    return features.value_ratios(user_lifetime(spark, folder, as_of))


def user_snapshot(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """One row per user with lifetime features, recency and segment at ``as_of``."""
    return features.user_feature_snapshot(clean_event_log(spark, folder, as_of), as_of)


def segment_sizes(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF,
                  low: int = features.SEGMENT_LOW, high: int = features.SEGMENT_HIGH) -> DataFrame:
    """Users, events and purchases per activity segment."""
    return features.user_segments(clean_event_log(spark, folder, as_of), low, high)


def event_counts(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Total, purchase and other event counts of the clean log."""
    return profile.event_summary(clean_event_log(spark, folder, as_of))


def event_value_description(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of value."""
    return profile.describe_value(clean_event_log(spark, folder, as_of))


def run_report_statistics(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Event counts and value statistics of the feature table, for the run report.

    Feature rows are the clean rows with columns added, and these statistics use
    only action and value, so they are taken from the clean log directly.
    """
    return profile.report_statistics(clean_event_log(spark, folder, as_of))


def purchase_rate_by_slot(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Purchase share per weekday and hour (UTC); only the per-row calendar columns are needed."""
    return profile.purchase_rate_by_hour_weekday(features.add_calendar(clean_event_log(spark, folder, as_of)))


def daily_actions(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Daily events, users and value per normalised action."""
    return profile.daily_action_summary(clean_event_log(spark, folder, as_of))


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per receipt day and delay band between event time and receipt."""
    return profile.late_arrival_profile(_events(spark, folder))


def segment_funnel(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Viewers, cart adders and buyers per activity segment, with conversion rates."""
    return profile.segment_conversion_funnel_from_events(clean_event_log(spark, folder, as_of))


def feature_audit(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Presence, nulls and out-of-range counts of the calendar feature columns
    (per-row columns, so the lifetime and window features are not computed)."""
    return profile.audit_features(features.add_calendar(clean_event_log(spark, folder, as_of)))


def daily_active_users_approx(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Approximate distinct users per day of the clean log (HyperLogLog++)."""
    return profile.approx_daily_active_users(clean_event_log(spark, folder, as_of))


def value_quantiles_approx(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value per action."""
    return profile.approx_value_quantiles(clean_event_log(spark, folder, as_of))


def input_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the four input tables."""
    use_job_settings(spark)
    frames = {name: tables.read_table(spark, folder, name)
              for name in (tables.EVENT_LOG, tables.LANDING_ROWS, tables.PREDICTION_LOG, tables.MODEL_RUNS)}
    return profile.table_shape(frames)


def user_visits(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF, gap_seconds: int = 1800) -> DataFrame:
    """Each user's clean events grouped into visits separated by inactivity."""
    return sessions.user_sessions(materialized_clean_log(spark, folder, as_of, ACTIVITY_COLUMNS), gap_seconds)


def model_input_drift(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF) -> DataFrame:
    """How far each model input of each finished run has moved since its training period."""
    table = event_feature_table(spark, folder, as_of).checkpoint()
    return drift.feature_drift(table, tables.model_runs(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF, cutoff: str = "2025-11-01 00:00:00") -> DataFrame:
    """What each known user was expected to spend in the 30 days from ``cutoff``, and did."""
    return forecast.forecast_user_revenue(materialized_clean_log(spark, folder, as_of, ACTIVITY_COLUMNS), cutoff)
