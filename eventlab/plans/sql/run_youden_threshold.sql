-- Per run, the threshold with the largest TPR - FPR (exact integer comparison), ties to the highest.
SELECT run_id, threshold, tpr, fpr, youden_j FROM (
    SELECT run_id, score AS threshold, tp / "P" AS tpr, fp / "N" AS fpr, tp / "P" - fp / "N" AS youden_j,
           row_number() OVER (PARTITION BY run_id
                              ORDER BY CAST(tp AS HUGEINT) * "N" - CAST(fp AS HUGEINT) * "P" DESC, score DESC) AS rn
    FROM ({score_curve}) WHERE "P" > 0 AND "N" > 0
) WHERE rn = 1
