-- TPR and FPR of each run at every distinct logged score.
SELECT run_id, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN "P" > 0 AND "N" > 0 THEN tp / "P" END AS tpr,
       CASE WHEN "P" > 0 AND "N" > 0 THEN fp / "N" END AS fpr
FROM ({score_curve})
