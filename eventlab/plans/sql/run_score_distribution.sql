-- Daily monitoring figures per run over each prediction id once.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM prediction_log) WHERE rn = 1
)
SELECT run_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS rows,
       count(score) AS scored, count(label) AS labelled, avg(score) AS mean_score,
       CASE WHEN count(score) = 0 THEN NULL ELSE count(*) FILTER (WHERE score >= 0.5) / count(score) END AS predicted_share,
       CASE WHEN count(label) = 0 THEN NULL ELSE count(*) FILTER (WHERE label = 1.0) / count(label) END AS positive_share
FROM p GROUP BY ALL
