-- Class counts per run, UTC event date and score.
SELECT run_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, score,
       count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives
FROM ({scored_rows}) GROUP BY ALL
