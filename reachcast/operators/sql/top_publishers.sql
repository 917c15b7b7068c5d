-- The ten publishers with most distinct impressions.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
p AS (SELECT publisher, count(*) AS n_impressions, count(DISTINCT user_id) AS n_users FROM imp GROUP BY publisher),
r AS (SELECT row_number() OVER (ORDER BY n_impressions DESC, publisher ASC)::INTEGER AS rank, publisher, n_impressions,
             n_users, n_impressions / (SELECT sum(n_impressions) FROM p) AS share FROM p)
SELECT * FROM r WHERE rank <= 10
