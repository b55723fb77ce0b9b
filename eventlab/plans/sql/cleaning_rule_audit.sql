-- Rows removed by each cleaning rule, counted at the first rule that drops them.
WITH raw AS (
    SELECT event_id, trim(lower(user_id), ' ') AS user_id, event_time,
           trim(lower(action), ' ') AS action, value
    FROM event_log
),
s1 AS (SELECT * FROM raw WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL
                         AND value IS NOT NULL AND NOT isnan(value)),
s2 AS (SELECT * FROM s1 WHERE value >= 0),
cum AS (SELECT value, count(*) OVER (ORDER BY value) AS k, count(*) OVER () AS n FROM s2),
q AS (SELECT min(value) FILTER (WHERE k * 4 >= n) AS q1, min(value) FILTER (WHERE k * 4 >= 3 * n) AS q3 FROM cum),
s3 AS (SELECT s2.* FROM s2, q WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)),
s4 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_time, action ORDER BY value, event_id) AS rn FROM s3) WHERE rn = 1),
s5 AS (SELECT * FROM s4 WHERE event_time <= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
c AS (SELECT (SELECT count(*) FROM raw) AS c0, (SELECT count(*) FROM s1) AS c1, (SELECT count(*) FROM s2) AS c2,
             (SELECT count(*) FROM s3) AS c3, (SELECT count(*) FROM s4) AS c4, (SELECT count(*) FROM s5) AS c5)
SELECT * FROM (
    SELECT 1 AS step, 'missing_required' AS rule, c0 AS rows_in, c0 - c1 AS rows_removed FROM c
    UNION ALL SELECT 2, 'negative_value', c1, c1 - c2 FROM c
    UNION ALL SELECT 3, 'outlier', c2, c2 - c3 FROM c
    UNION ALL SELECT 4, 'duplicate', c3, c3 - c4 FROM c
    UNION ALL SELECT 5, 'future', c4, c4 - c5 FROM c
    UNION ALL SELECT 6, 'kept', c5, 0 FROM c
)
