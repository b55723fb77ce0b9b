-- Accuracy and support-weighted F1 of the most probable class (score > 0.5).
WITH c AS (
    SELECT run_id,
           count(*) FILTER (WHERE score > 0.5 AND label = 1.0) AS tp,
           count(*) FILTER (WHERE score > 0.5 AND label = 0.0) AS fp,
           count(*) FILTER (WHERE score <= 0.5 AND label = 1.0) AS fn,
           count(*) FILTER (WHERE score <= 0.5 AND label = 0.0) AS tn
    FROM ({scored_rows}) GROUP BY run_id
), p AS (
    SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
    FROM c
)
SELECT run_id, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       ((tn + fp) * CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END
        + (tp + fn) * CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END) / (tp + fp + fn + tn) AS weighted_f1
FROM p
