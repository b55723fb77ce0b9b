-- Presence, rows, nulls and out-of-range values of the calendar feature columns.
WITH f AS ({event_feature_table})
SELECT 'hour' AS column_name, true AS present, count(*) AS rows, count(*) FILTER (WHERE hour IS NULL) AS null_count,
       count(*) FILTER (WHERE hour < 0 OR hour > 23) AS out_of_range FROM f
UNION ALL SELECT 'day_of_week', true, count(*), count(*) FILTER (WHERE day_of_week IS NULL),
       count(*) FILTER (WHERE day_of_week < 1 OR day_of_week > 7) FROM f
UNION ALL SELECT 'day_of_month', true, count(*), count(*) FILTER (WHERE day_of_month IS NULL),
       count(*) FILTER (WHERE day_of_month < 1 OR day_of_month > 31) FROM f
UNION ALL SELECT 'week_of_year', true, count(*), count(*) FILTER (WHERE week_of_year IS NULL),
       count(*) FILTER (WHERE week_of_year < 1 OR week_of_year > 53) FROM f
UNION ALL SELECT 'month', true, count(*), count(*) FILTER (WHERE month IS NULL),
       count(*) FILTER (WHERE month < 1 OR month > 12) FROM f
UNION ALL SELECT 'is_weekend', true, count(*), count(*) FILTER (WHERE is_weekend IS NULL),
       count(*) FILTER (WHERE is_weekend < 0 OR is_weekend > 1) FROM f
