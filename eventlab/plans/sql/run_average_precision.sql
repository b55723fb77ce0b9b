-- Step-wise area under each run's precision-recall curve.
SELECT run_id, CASE WHEN max("P") > 0 THEN sum(positives * tp / (tp + fp)) / max("P") END AS average_precision
FROM ({score_curve}) GROUP BY run_id
