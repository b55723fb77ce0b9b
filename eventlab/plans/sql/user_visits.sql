-- Visits of each user: a new one starts after more than 30 minutes without an event.
WITH ordered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
    FROM ({clean_event_log})
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM ordered
), visits AS (
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
           count(*) FILTER (action = 'purchase') AS purchases, sum(value) AS total_value
    FROM numbered GROUP BY user_id, visit
)
SELECT user_id, session_start, session_end,
       (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS duration_seconds, events, purchases, total_value,
       (epoch_us(session_start) - epoch_us(lag(session_end) OVER (PARTITION BY user_id ORDER BY session_start)))
           // 1000000 AS idle_seconds
FROM visits
