-- Per campaign: invert each usable member, average per target, clip to [0, 1].
WITH s AS (SELECT DISTINCT * FROM model_scores),
z AS (SELECT campaign_id, target, CASE WHEN (score::VARCHAR ILIKE '%nan') THEN NULL ELSE 0.23 * score + 1 END AS z FROM s),
v AS (SELECT campaign_id, target, sign(z) * pow(abs(z), 1 / 0.23) AS v FROM z),
m AS (SELECT campaign_id, avg(v) FILTER (WHERE target = 'at_least_one') AS o, avg(v) FILTER (WHERE target = 'at_least_two') AS t,
             avg(v) FILTER (WHERE target = 'at_least_three') AS h, count(v) AS n_members FROM v GROUP BY campaign_id)
SELECT campaign_id, least(greatest(o, 0), 1) AS at_least_one, least(greatest(t, 0), 1) AS at_least_two,
       least(greatest(h, 0), 1) AS at_least_three, n_members
FROM m
