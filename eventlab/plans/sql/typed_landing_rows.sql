-- Drop lines with event time and value typed; text that does not convert becomes null.
SELECT file_name, line_no, user_id,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?|T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?)')
            THEN TRY_CAST(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time,
       action,
       CASE WHEN trim(value) = 'NaN' THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
       channel
FROM landing_rows
