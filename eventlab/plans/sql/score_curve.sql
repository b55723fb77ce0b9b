-- Per run and distinct score: class counts at the score, rows at or above it, class totals.
WITH h AS (
    SELECT run_id, score,
           count(*) FILTER (WHERE label = 1.0) AS positives,
           count(*) FILTER (WHERE label = 0.0) AS negatives
    FROM ({scored_rows}) GROUP BY run_id, score
)
SELECT run_id, score, positives, negatives,
       sum(positives) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
       sum(negatives) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
       sum(positives) OVER (PARTITION BY run_id) AS "P",
       sum(negatives) OVER (PARTITION BY run_id) AS "N"
FROM h
