-- Per run: headline smoothed log accuracy ratio.
WITH f AS (SELECT DISTINCT * FROM forecasts),
a AS (SELECT DISTINCT * FROM answers),
pl AS (SELECT f.run_id, f.campaign_id, 'at_least_one' AS target, f.at_least_one AS p, a.at_least_one AS y FROM f JOIN a USING (campaign_id)
       UNION ALL SELECT f.run_id, f.campaign_id, 'at_least_two', f.at_least_two, a.at_least_two FROM f JOIN a USING (campaign_id)
       UNION ALL SELECT f.run_id, f.campaign_id, 'at_least_three', f.at_least_three, a.at_least_three FROM f JOIN a USING (campaign_id)),
pr AS (SELECT *, CASE WHEN p IS NULL OR y IS NULL OR (p::VARCHAR ILIKE '%nan') OR (y::VARCHAR ILIKE '%nan') THEN NULL
                      WHEN (p + 0.005) / (y + 0.005) > 0 THEN abs(ln((p + 0.005) / (y + 0.005))) END AS e FROM pl),
t AS (SELECT run_id, target, avg(e) AS m, count(*) AS n FROM pr GROUP BY 1, 2)
SELECT run_id, CASE WHEN count(m) = 3 THEN round_even(100 * (exp(avg(m)) - 1), 2) END AS score, max(n) AS n_pairs FROM t GROUP BY run_id
