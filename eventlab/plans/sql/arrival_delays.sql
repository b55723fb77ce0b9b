-- Events per receipt date and delay band, each event id once.
WITH e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM event_log WHERE event_time IS NOT NULL)
    WHERE rn = 1
), d AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
           epoch_us(received_at) - epoch_us(event_time) AS delay
    FROM e
)
SELECT received_date,
       CASE WHEN delay < 0 THEN 'negative' WHEN delay < 60000000 THEN 'under_1m'
            WHEN delay < 3600000000 THEN 'under_1h' WHEN delay < 86400000000 THEN 'under_1d'
            WHEN delay < 604800000000 THEN 'under_7d' ELSE 'over_7d' END AS band,
       count(*) AS events, CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL
