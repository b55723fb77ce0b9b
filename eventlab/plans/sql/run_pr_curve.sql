-- Precision and recall of each run at every distinct logged score.
SELECT run_id, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS precision, CASE WHEN "P" > 0 THEN tp / "P" END AS recall
FROM ({score_curve})
