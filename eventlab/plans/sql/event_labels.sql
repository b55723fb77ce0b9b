-- Purchase label of every feature row.
SELECT event_id, CASE WHEN action = 'purchase' THEN 1.0 ELSE 0.0 END AS label FROM ({clean_event_log})
