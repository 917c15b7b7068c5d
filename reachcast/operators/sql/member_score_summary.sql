-- Headline score of each ensemble member alone, with mean and spread across members.
WITH s AS (SELECT DISTINCT * FROM model_scores),
a AS (SELECT DISTINCT * FROM answers),
y AS (SELECT campaign_id, 'at_least_one' AS target, at_least_one AS y FROM a UNION ALL SELECT campaign_id, 'at_least_two', at_least_two FROM a
      UNION ALL SELECT campaign_id, 'at_least_three', at_least_three FROM a),
z AS (SELECT campaign_id, target, member, CASE WHEN (score::VARCHAR ILIKE '%nan') THEN NULL ELSE 0.23 * score + 1 END AS z FROM s),
p AS (SELECT campaign_id, target, member, sign(z) * pow(abs(z), 1 / 0.23) AS p FROM z),
e AS (SELECT member, target, avg(CASE WHEN p IS NOT NULL AND (p + 0.005) / (y + 0.005) > 0 THEN abs(ln((p + 0.005) / (y + 0.005))) END) AS m
      FROM p JOIN y USING (campaign_id, target) GROUP BY 1, 2),
sc AS (SELECT member, CASE WHEN count(m) = 3 THEN round_even(100 * (exp(avg(m)) - 1), 2) END AS score FROM e GROUP BY member)
SELECT member, score, avg(score) OVER () AS mean_score, stddev_pop(score) OVER () AS std_score FROM sc
