-- Per run, the threshold with the largest F1 (1e-8 in the denominator), ties to the lowest.
SELECT run_id, threshold, precision, recall, f1 FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold ASC) AS rn FROM (
        SELECT run_id, score AS threshold, tp / (tp + fp) AS precision, tp / "P" AS recall,
               2.0 * (tp / (tp + fp)) * (tp / "P") / ((tp / (tp + fp)) + (tp / "P") + 1e-8) AS f1
        FROM ({score_curve}) WHERE "P" > 0
    )
) WHERE rn = 1
