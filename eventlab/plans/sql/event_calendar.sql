-- Calendar columns of each clean event, in UTC.
SELECT event_id, CAST(hour(t) AS INTEGER) AS hour, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
       CAST(day(t) AS INTEGER) AS day_of_month, CAST(week(t) AS INTEGER) AS week_of_year, CAST(month(t) AS INTEGER) AS month,
       CAST(floor(epoch(event_time)) AS BIGINT) AS event_timestamp,
       CAST(CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT *, timezone('UTC', event_time) AS t FROM ({clean_event_log}))
