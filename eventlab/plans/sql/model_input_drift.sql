-- Largest gap between the value distributions of a model input before and after a run's cut-off.
WITH inputs AS (
    SELECT run_id, train_from, train_to, unnest(list_distinct(features)) AS feature FROM model_runs WHERE status = 'finished'
), long AS (
    SELECT event_time, feature, round(x, 6) AS x
    FROM (UNPIVOT (SELECT event_time, COLUMNS(lambda c: c NOT IN (
        'event_id', 'user_id', 'event_time', 'action', 'received_at', 'device', 'referrer', 'max_event_time'))::DOUBLE
        FROM ({event_feature_table})) ON COLUMNS(* EXCLUDE event_time) INTO NAME feature VALUE x)
), counts AS (
    SELECT run_id, feature, x, count(*) FILTER (event_time >= train_from AND event_time < train_to) AS a,
           count(*) FILTER (event_time >= train_to) AS b
    FROM inputs JOIN long USING (feature) GROUP BY run_id, feature, x
), sizes AS (
    SELECT run_id, count(*) FILTER (event_time >= train_from AND event_time < train_to) AS train_rows,
           count(*) FILTER (event_time >= train_to) AS later_rows
    FROM (SELECT * FROM model_runs WHERE status = 'finished') CROSS JOIN (SELECT event_time FROM ({clean_event_log}))
    GROUP BY run_id
), shares AS (
    SELECT run_id, feature, sum(a) OVER w / train_rows AS share, sum(b) OVER w / later_rows AS later_share
    FROM counts JOIN sizes USING (run_id) WINDOW w AS (PARTITION BY run_id, feature ORDER BY x)
)
SELECT run_id, feature, any_value(train_rows) AS train_rows, any_value(later_rows) AS later_rows,
       max(abs(share - later_share)) AS drift
FROM inputs JOIN sizes USING (run_id) LEFT JOIN shares USING (run_id, feature) GROUP BY run_id, feature
