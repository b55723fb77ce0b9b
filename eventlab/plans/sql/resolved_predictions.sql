-- Logged predictions with pending labels taken from the events that they scored.
WITH outcomes AS (
    SELECT event_id, CASE WHEN trim(lower(any_value(action)), ' ') = 'purchase' THEN 1.0 ELSE 0.0 END AS outcome
    FROM event_log WHERE action IS NOT NULL GROUP BY event_id
), once AS (
    SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1
)
SELECT prediction_id, run_id, event_id, user_id, event_time, score,
       CAST(coalesce(label, outcome) AS DOUBLE) AS label, scored_at
FROM once LEFT JOIN outcomes USING (event_id)
