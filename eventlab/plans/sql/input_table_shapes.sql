-- Row and top-level column counts of the four input tables.
SELECT 'event_log' AS table_name, (SELECT count(*) FROM event_log) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE event_log)) AS column_count
UNION ALL SELECT 'landing_rows', (SELECT count(*) FROM landing_rows), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE landing_rows))
UNION ALL SELECT 'prediction_log', (SELECT count(*) FROM prediction_log), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE prediction_log))
UNION ALL SELECT 'model_runs', (SELECT count(*) FROM model_runs), (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE model_runs))
