-- One row per user: lifetime features, recency and segment at the reference time, last-week events.
SELECT user_id, sum(value) AS total_value, count(*) AS total_events,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_events,
       count(*) FILTER (WHERE action = 'purchase') / count(*) AS purchase_ratio,
       count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS avg_events_per_day,
       max(event_time) AS max_event_time,
       (epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - floor(epoch(max(event_time)))) / 86400 AS recency_days,
       CAST(CASE WHEN count(*) >= 100 THEN 2 WHEN count(*) >= 20 THEN 1 ELSE 0 END AS INTEGER) AS user_segment,
       count(*) FILTER (WHERE event_time > TIMESTAMPTZ '2025-11-24 00:00:00+00'
                         AND event_time <= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS last_7d_events
FROM ({clean_event_log}) GROUP BY user_id
