-- Event counts and value statistics of the feature table, for the run report.
SELECT count(*) AS total_events, count(*) FILTER (WHERE action = 'purchase') AS purchase_events,
       count(*) - count(*) FILTER (WHERE action = 'purchase') AS other_events,
       count(value) AS value_count, avg(value) AS value_mean, stddev_samp(value) AS value_std,
       min(value) AS value_min, quantile_cont(value, 0.25) AS value_q25, quantile_cont(value, 0.5) AS value_q50,
       quantile_cont(value, 0.75) AS value_q75, max(value) AS value_max
FROM ({event_feature_table})
