-- Ten equal-width bins of planned audience size.
WITH s0 AS (SELECT min(audience_size)::DOUBLE AS lo, max(audience_size)::DOUBLE AS hi FROM campaigns),
s AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS l, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS h FROM s0),
w AS (SELECT l, (h - l) / 10.0 AS w FROM s),
c AS (SELECT least(floor((audience_size - w.l) / w.w), 9)::INTEGER AS bin, count(*) AS n FROM campaigns, w
      WHERE audience_size IS NOT NULL GROUP BY 1),
b AS (SELECT w.*, unnest(range(10))::INTEGER AS bin FROM w)
SELECT b.bin, b.l + b.bin * b.w AS lower, b.l + (b.bin + 1) * b.w AS upper, coalesce(c.n, 0)::BIGINT AS n_campaigns
FROM b LEFT JOIN c USING (bin)
