-- Leak-free features: only the user's rows from strictly earlier whole seconds.
WITH c AS (
    SELECT *, CAST(floor(epoch(event_time)) AS BIGINT) AS s FROM ({clean_event_log})
)
SELECT event_id, user_id,
    count(*) OVER p AS prior_events,
    count(*) FILTER (WHERE action = 'purchase') OVER p AS prior_purchases,
    coalesce(sum(value) OVER p, 0.0) AS prior_value,
    CASE WHEN count(*) OVER p = 0 THEN NULL
         ELSE (count(*) FILTER (WHERE action = 'purchase') OVER p) / (count(*) OVER p) END AS prior_purchase_ratio,
    count(*) FILTER (WHERE action = 'purchase') OVER w AS rolling_purchase_7d,
    coalesce(sum(value) OVER w, 0.0) AS rolling_value_7d,
    count(*) OVER w AS rolling_events_7d,
    s - max(s) OVER p AS recency_seconds
FROM c
WINDOW p AS (PARTITION BY user_id ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       w AS (PARTITION BY user_id ORDER BY s RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
