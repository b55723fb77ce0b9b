-- Exact discrete quartiles of value (repeats counted) and the 1.5 IQR fences.
WITH base AS (
    SELECT value FROM event_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
), cum AS (SELECT value, count(*) OVER (ORDER BY value) AS k, count(*) OVER () AS n FROM base),
q AS (SELECT min(value) FILTER (WHERE k * 4 >= n) AS q1, min(value) FILTER (WHERE k * 4 >= 3 * n) AS q3 FROM cum)
SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
