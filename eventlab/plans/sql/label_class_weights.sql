-- Rows, inverse-frequency weight and balanced weight per label.
WITH c AS (SELECT label, count(*) AS rows FROM ({event_labels}) GROUP BY label)
SELECT label, rows, sum(rows) OVER () / rows AS weight, sum(rows) OVER () / (count(*) OVER () * rows) AS balanced_weight
FROM c
