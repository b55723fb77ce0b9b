-- Daily events, distinct users and value per normalised action.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, action, count(*) AS events,
       count(DISTINCT user_id) AS users, sum(value) AS total_value
FROM ({clean_event_log}) GROUP BY ALL
