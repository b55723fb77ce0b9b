-- One row per normalised (user, time, action): lowest value (nulls and NaN last), then lowest event id.
SELECT event_id, user_id, event_time, action, value, received_at, device, referrer FROM (
    SELECT event_id, trim(lower(user_id), ' ') AS user_id, event_time, trim(lower(action), ' ') AS action,
           value, received_at, device, referrer,
           row_number() OVER (PARTITION BY trim(lower(user_id), ' '), event_time, trim(lower(action), ' ')
                              ORDER BY value ASC NULLS LAST, event_id) AS rn
    FROM event_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND action IS NOT NULL
) WHERE rn = 1
