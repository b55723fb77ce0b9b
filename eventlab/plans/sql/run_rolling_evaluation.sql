-- Metrics at 0.5 and exact AUC over every seven consecutive observed dates of each run.
WITH d AS (
    SELECT run_id, event_date, row_number() OVER (PARTITION BY run_id ORDER BY event_date) AS k
    FROM (SELECT DISTINCT run_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM ({scored_rows}))
), w AS (
    SELECT a.run_id, a.k AS win,
           strftime(b.event_date, '%Y-%m-%d') || ' to ' || strftime(a.event_date, '%Y-%m-%d') AS period
    FROM d a JOIN d b ON a.run_id = b.run_id AND b.k = a.k - 6 WHERE a.k >= 7
), rows_w AS (
    SELECT w.run_id, w.win, w.period, s.score, s.label
    FROM w JOIN d ON d.run_id = w.run_id AND d.k BETWEEN w.win - 6 AND w.win
    JOIN ({scored_rows}) s ON s.run_id = d.run_id AND CAST(timezone('UTC', s.event_time) AS DATE) = d.event_date
), c AS (
    SELECT run_id, period,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1.0) AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label = 0.0) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1.0) AS fn
    FROM rows_w GROUP BY run_id, period
), h AS (
    SELECT run_id, period, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
    FROM rows_w GROUP BY run_id, period, score
), cu AS (
    SELECT *, sum(pos) OVER (PARTITION BY run_id, period ORDER BY score DESC) AS tpc,
              sum(pos) OVER (PARTITION BY run_id, period) AS "P", sum(neg) OVER (PARTITION BY run_id, period) AS "N"
    FROM h
), a AS (
    SELECT run_id, period, CASE WHEN max("P") > 0 AND max("N") > 0
        THEN sum(neg * (2 * (tpc - pos) + pos)) / (2.0 * max("P") * max("N")) END AS roc_auc
    FROM cu GROUP BY run_id, period
), m AS (
    SELECT run_id, period, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
    FROM c
)
SELECT m.run_id, m.period, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, roc_auc
FROM m JOIN a USING (run_id, period)
