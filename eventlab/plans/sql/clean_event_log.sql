-- Clean events: required fields, normalised text, non-negative values,
-- exact interquartile fences, one row per (user, time, action), no future rows.
WITH base AS (
    SELECT event_id, trim(lower(user_id), ' ') AS user_id, event_time,
           trim(lower(action), ' ') AS action, value, received_at, device, referrer
    FROM event_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
),
cum AS (
    SELECT value, count(*) OVER (ORDER BY value) AS at_or_below, count(*) OVER () AS n FROM base
),
q AS (
    SELECT min(value) FILTER (WHERE at_or_below * 4 >= n) AS q1,
           min(value) FILTER (WHERE at_or_below * 4 >= 3 * n) AS q3
    FROM cum
),
kept AS (
    SELECT b.* FROM base b, q
    WHERE b.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND b.value <= q.q3 + 1.5 * (q.q3 - q.q1)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, event_time, action
                                 ORDER BY value, event_id) AS rn
    FROM kept
)
SELECT event_id, user_id, event_time, action, value, received_at, device, referrer
FROM ranked
WHERE rn = 1 AND event_time <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
