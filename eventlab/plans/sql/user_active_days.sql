-- Distinct active UTC dates per user.
SELECT user_id, count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days
FROM ({clean_event_log}) GROUP BY user_id
