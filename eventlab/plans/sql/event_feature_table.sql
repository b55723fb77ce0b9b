-- Per-event features over the clean events: calendar parts in UTC, lifetime
-- totals per user, and the trailing frame [s - 7 days, s] on whole seconds.
WITH c AS (
    SELECT *, timezone('UTC', event_time) AS t, CAST(floor(epoch(event_time)) AS BIGINT) AS s
    FROM ({clean_event_log})
),
days AS (
    SELECT user_id, count(DISTINCT CAST(t AS DATE)) AS active_days FROM c GROUP BY user_id
),
f AS (
    SELECT c.*,
        CAST(hour(t) AS INTEGER) AS hour,
        CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
        CAST(day(t) AS INTEGER) AS day_of_month,
        CAST(week(t) AS INTEGER) AS week_of_year,
        CAST(month(t) AS INTEGER) AS month,
        s AS event_timestamp,
        CAST(CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        sum(value) OVER u AS total_value,
        count(*) OVER u AS total_events,
        count(*) FILTER (WHERE action = 'purchase') OVER u AS purchase_events,
        count(*) FILTER (WHERE action = 'add_to_cart') OVER u AS add_to_cart_events,
        count(*) FILTER (WHERE action = 'purchase') OVER r AS rolling_purchase_7d,
        sum(value) OVER r AS rolling_value_7d,
        count(*) OVER r AS rolling_events_7d,
        max(event_time) OVER u AS max_event_time
    FROM c
    WINDOW u AS (PARTITION BY user_id),
           r AS (PARTITION BY user_id ORDER BY s RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)
)
SELECT event_id, f.user_id, event_time, action, value, received_at, device, referrer,
    hour, day_of_week, day_of_month, week_of_year, month, event_timestamp, is_weekend,
    total_value, total_events, purchase_events, add_to_cart_events,
    purchase_events / total_events AS purchase_ratio,
    add_to_cart_events / total_events AS add_to_cart_ratio,
    rolling_purchase_7d, rolling_value_7d, rolling_events_7d,
    rolling_value_7d / rolling_events_7d AS rolling_avg_value_7d,
    d.active_days,
    total_events / d.active_days AS avg_events_per_day,
    max_event_time,
    (epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - floor(epoch(max_event_time))) / 86400 AS recency_days,
    CAST(CASE WHEN total_events >= 100 THEN 2 WHEN total_events >= 20 THEN 1 ELSE 0 END AS INTEGER) AS user_segment
FROM f JOIN days d ON f.user_id = d.user_id
