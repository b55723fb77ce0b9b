-- Users, events and purchases per activity segment (20 and 100 lifetime events), all segments present.
WITH u AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (WHERE action = 'purchase') AS p FROM ({clean_event_log}) GROUP BY user_id
), s AS (
    SELECT CASE WHEN n >= 100 THEN 2 WHEN n >= 20 THEN 1 ELSE 0 END AS seg, count(*) AS users, sum(n) AS events, sum(p) AS purchases
    FROM u GROUP BY 1
)
SELECT CAST(g.seg AS INTEGER) AS user_segment, coalesce(users, 0) AS users, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(purchases, 0) AS BIGINT) AS purchases,
       CASE WHEN coalesce(events, 0) = 0 THEN NULL ELSE purchases / events END AS purchase_rate
FROM (VALUES (0), (1), (2)) g(seg) LEFT JOIN s ON s.seg = g.seg
