-- Four cells per run: label 0/1 by prediction (score >= 0.5), empty cells as 0.
WITH cells AS (
    SELECT r.run_id, l.label, p.prediction
    FROM (SELECT DISTINCT run_id FROM ({scored_rows})) r,
         (VALUES (0.0), (1.0)) l(label), (VALUES (0), (1)) p(prediction)
)
SELECT c.run_id, CAST(c.label AS DOUBLE) AS label, CAST(c.prediction AS INTEGER) AS prediction,
       count(s.run_id) AS count
FROM cells c LEFT JOIN ({scored_rows}) s
  ON s.run_id = c.run_id AND s.label = c.label AND CAST(s.score >= 0.5 AS INTEGER) = c.prediction
GROUP BY c.run_id, c.label, c.prediction
