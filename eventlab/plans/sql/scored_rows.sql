-- Logged predictions with score and label, one row per prediction id.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS _rn
    FROM prediction_log WHERE score IS NOT NULL AND label IS NOT NULL
) WHERE _rn = 1
