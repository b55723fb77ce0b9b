-- Viewers, cart adders and buyers per segment with step conversion, all segments present.
WITH u AS (
    SELECT user_segment, user_id, max(CAST(action = 'view' AS INTEGER)) AS v,
           max(CAST(action = 'add_to_cart' AS INTEGER)) AS c, max(CAST(action = 'purchase' AS INTEGER)) AS b
    FROM ({event_feature_table}) GROUP BY ALL
), s AS (SELECT user_segment, count(*) AS users, sum(v) AS viewers, sum(c) AS carters, sum(b) AS buyers FROM u GROUP BY 1)
SELECT CAST(g.seg AS INTEGER) AS user_segment, coalesce(users, 0) AS users, CAST(coalesce(viewers, 0) AS BIGINT) AS viewers,
       CAST(coalesce(carters, 0) AS BIGINT) AS carters, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers,
       CASE WHEN coalesce(viewers, 0) = 0 THEN NULL ELSE carters / viewers END AS cart_rate,
       CASE WHEN coalesce(carters, 0) = 0 THEN NULL ELSE buyers / carters END AS buy_rate
FROM (VALUES (0), (1), (2)) g(seg) LEFT JOIN s ON s.user_segment = g.seg
