-- Drop lines that fail validation, with the first failing reason and their original texts.
WITH t AS (
    SELECT file_name, line_no, event_time AS event_time_text, value AS value_text, user_id, action,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?|T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?)')
                THEN TRY_CAST(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts,
           CASE WHEN trim(value) = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
    FROM landing_rows
), r AS (
    SELECT *, CASE WHEN user_id IS NULL OR trim(user_id) = '' THEN 'missing_user'
                   WHEN ts IS NULL THEN 'bad_time'
                   WHEN action IS NULL THEN 'missing_action'
                   WHEN v IS NULL OR isnan(v) THEN 'bad_value'
                   WHEN v < 0 THEN 'negative_value'
                   WHEN ts > TIMESTAMP '2025-12-01 00:00:00' THEN 'future_time' END AS reason
    FROM t
)
SELECT file_name, line_no, event_time_text, value_text, reason FROM r WHERE reason IS NOT NULL
