-- The raw log with null values as 0.0 and null actions as 'unknown'.
SELECT event_id, user_id, event_time, coalesce(action, 'unknown') AS action, coalesce(value, 0.0) AS value,
       received_at, device, referrer
FROM event_log
