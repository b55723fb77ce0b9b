-- Finished runs whose F1 beats that of every earlier registered run of their trainer.
WITH rated AS (
    SELECT r.run_id, trainer, started_at, f1, CASE WHEN status = 'finished' THEN f1 END AS eligible
    FROM model_runs r LEFT JOIN ({run_f1_threshold}) USING (run_id)
), judged AS (
    SELECT *, coalesce(eligible > coalesce(max(eligible) OVER (
        PARTITION BY trainer ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1), false)
        AS registered
    FROM rated
)
SELECT run_id, trainer, f1, registered, CASE WHEN registered THEN CAST(
    count(*) FILTER (registered) OVER (PARTITION BY trainer ORDER BY started_at, run_id) AS INTEGER) END AS version
FROM judged
