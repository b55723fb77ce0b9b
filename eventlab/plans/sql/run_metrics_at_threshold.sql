-- Confusion counts and class-1 metrics per run at threshold 0.5.
WITH c AS (
    SELECT run_id,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1.0) AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label = 0.0) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1.0) AS fn,
           count(*) FILTER (WHERE score < 0.5 AND label = 0.0) AS tn
    FROM ({scored_rows}) GROUP BY run_id
), m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
    FROM c
)
SELECT run_id, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM m
