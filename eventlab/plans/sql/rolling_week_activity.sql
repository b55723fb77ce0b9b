-- Trailing seven-day purchases, value and events per clean event, frame [s - 604800, s] on whole seconds.
WITH c AS (SELECT *, CAST(floor(epoch(event_time)) AS BIGINT) AS s FROM ({clean_event_log}))
SELECT event_id, user_id, s AS event_timestamp,
       count(*) FILTER (WHERE action = 'purchase') OVER r AS rolling_purchase_7d,
       sum(value) OVER r AS rolling_value_7d, count(*) OVER r AS rolling_events_7d,
       (sum(value) OVER r) / (count(*) OVER r) AS rolling_avg_value_7d
FROM c WINDOW r AS (PARTITION BY user_id ORDER BY s RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)
