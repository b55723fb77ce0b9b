-- Each scored prediction, once per id, with prediction = score >= 0.5.
SELECT prediction_id, run_id, label, score, CAST(score >= 0.5 AS INTEGER) AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM prediction_log WHERE score IS NOT NULL
) WHERE rn = 1
