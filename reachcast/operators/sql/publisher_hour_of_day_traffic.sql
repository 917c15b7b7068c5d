-- Per publisher and hour of day: distinct impressions and share of the publisher's traffic.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
c AS (SELECT publisher, hour % 24 AS time, count(*) AS n_impressions FROM imp GROUP BY 1, 2)
SELECT publisher, time, n_impressions, n_impressions / sum(n_impressions) OVER (PARTITION BY publisher) AS share FROM c
