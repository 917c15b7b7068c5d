-- Ten-bin histograms of each label under each compared transform.
WITH a AS (SELECT DISTINCT * FROM answers),
l AS (SELECT 'at_least_one' AS target, at_least_one AS y FROM a UNION ALL SELECT 'at_least_two', at_least_two FROM a
      UNION ALL SELECT 'at_least_three', at_least_three FROM a),
t AS (SELECT target, 'raw' AS transform, y AS value FROM l
      UNION ALL SELECT target, 'box_cox_0.26', (pow(y, 0.26) - 1) / 0.26 FROM l
      UNION ALL SELECT target, 'box_cox_0.15', (pow(y, 0.15) - 1) / 0.15 FROM l
      UNION ALL SELECT target, 'box_cox_0.1', (pow(y, 0.1) - 1) / 0.1 FROM l
      UNION ALL SELECT target, 'log', ln(y + 0.0001) FROM l),
s0 AS (SELECT target, transform, min(value) AS lo, max(value) AS hi FROM t WHERE value IS NOT NULL AND NOT (value::VARCHAR ILIKE '%nan') GROUP BY 1, 2),
s AS (SELECT target, transform, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS l, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS h FROM s0),
w AS (SELECT *, (h - l) / 10.0 AS w FROM s),
c AS (SELECT t.target, t.transform, least(floor((t.value - w.l) / w.w), 9)::INTEGER AS bin, count(*) AS n
      FROM t JOIN w USING (target, transform) WHERE t.value IS NOT NULL AND NOT (t.value::VARCHAR ILIKE '%nan') GROUP BY 1, 2, 3),
b AS (SELECT w.*, unnest(range(10))::INTEGER AS bin FROM w)
SELECT b.target, b.transform, b.bin, b.l + b.bin * b.w AS lower, b.l + (b.bin + 1) * b.w AS upper, coalesce(c.n, 0)::BIGINT AS n_campaigns
FROM b LEFT JOIN c USING (target, transform, bin)
