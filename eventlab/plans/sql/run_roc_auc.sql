-- Exact ROC AUC per run: positive/negative pairs ranked right, ties counting half.
SELECT run_id, CAST(max("P") AS BIGINT) AS positives, CAST(max("N") AS BIGINT) AS negatives,
       CASE WHEN max("P") > 0 AND max("N") > 0
            THEN sum(negatives * (2 * (tp - positives) + positives)) / (2.0 * max("P") * max("N")) END AS roc_auc
FROM ({score_curve}) GROUP BY run_id
