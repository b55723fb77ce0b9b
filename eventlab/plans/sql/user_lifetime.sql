-- Per-user lifetime totals, ratios and active days.
SELECT user_id, sum(value) AS total_value, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_events,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_events,
       count(*) FILTER (WHERE action = 'purchase') / count(*) AS purchase_ratio,
       count(*) FILTER (WHERE action = 'add_to_cart') / count(*) AS add_to_cart_ratio,
       count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS avg_events_per_day,
       min(event_time) AS first_event_time, max(event_time) AS max_event_time
FROM ({clean_event_log}) GROUP BY user_id
