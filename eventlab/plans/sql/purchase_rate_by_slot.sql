-- Purchase share per weekday (1 = Sunday) and UTC hour.
SELECT day_of_week, hour, count(*) AS events, count(*) FILTER (WHERE action = 'purchase') AS purchases,
       count(*) FILTER (WHERE action = 'purchase') / count(*) AS purchase_rate, avg(value) AS avg_value
FROM ({event_feature_table}) GROUP BY ALL
