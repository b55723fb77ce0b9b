-- The eighteen model inputs of each feature row, in order, as one list of doubles.
SELECT event_id, CASE WHEN action = 'purchase' THEN 1.0 ELSE 0.0 END AS label,
       [CAST(value AS DOUBLE), hour, day_of_week, day_of_month, week_of_year, month, is_weekend, total_value,
        total_events, purchase_events, purchase_ratio, avg_events_per_day, recency_days, rolling_purchase_7d,
        rolling_value_7d, rolling_events_7d, rolling_avg_value_7d, user_segment]::DOUBLE[] AS features
FROM ({event_feature_table})
