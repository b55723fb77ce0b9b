-- Total, purchase and other event counts of the clean log.
SELECT count(*) AS total_events, count(*) FILTER (WHERE action = 'purchase') AS purchase_events,
       count(*) - count(*) FILTER (WHERE action = 'purchase') AS other_events
FROM ({clean_event_log})
