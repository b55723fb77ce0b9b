-- The four per-user value ratios; a zero divisor gives null.
SELECT user_id,
       CASE WHEN total_events = 0 THEN NULL ELSE total_value / total_events END AS avg_value_per_event,
       CASE WHEN total_value = 0 THEN NULL ELSE purchase_events / total_value END AS purchase_conversion_value_ratio,
       CASE WHEN total_value = 0 THEN NULL ELSE add_to_cart_events / total_value END AS cart_conversion_value_ratio,
       CASE WHEN total_events = 0 THEN NULL ELSE active_days / total_events END AS avg_days_between_events
FROM ({user_lifetime})
