-- Per run and audience-size bin: headline score.
WITH f AS (SELECT DISTINCT * FROM forecasts),
a AS (SELECT DISTINCT * FROM answers),
pl AS (SELECT f.run_id, f.campaign_id, 'at_least_one' AS target, f.at_least_one AS p, a.at_least_one AS y FROM f JOIN a USING (campaign_id)
       UNION ALL SELECT f.run_id, f.campaign_id, 'at_least_two', f.at_least_two, a.at_least_two FROM f JOIN a USING (campaign_id)
       UNION ALL SELECT f.run_id, f.campaign_id, 'at_least_three', f.at_least_three, a.at_least_three FROM f JOIN a USING (campaign_id)),
pr AS (SELECT *, CASE WHEN p IS NULL OR y IS NULL OR (p::VARCHAR ILIKE '%nan') OR (y::VARCHAR ILIKE '%nan') THEN NULL
                      WHEN (p + 0.005) / (y + 0.005) > 0 THEN abs(ln((p + 0.005) / (y + 0.005))) END AS e FROM pl),
s0 AS (SELECT min(audience_size)::DOUBLE AS lo, max(audience_size)::DOUBLE AS hi FROM campaigns),
s AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS l, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS h FROM s0),
cb AS (SELECT campaign_id, least(floor((audience_size - s.l) / ((s.h - s.l) / 10.0)), 9)::INTEGER AS bin FROM campaigns, s),
t AS (SELECT run_id, bin, target, avg(e) AS m, count(*) AS n FROM pr JOIN cb USING (campaign_id) GROUP BY 1, 2, 3)
SELECT run_id, bin, max(n) AS n_pairs, CASE WHEN count(m) = 3 THEN round_even(100 * (exp(avg(m)) - 1), 2) END AS score FROM t GROUP BY 1, 2
