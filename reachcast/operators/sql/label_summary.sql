-- Per target: count, mean, population spread, range, zeros and order breaks.
WITH a AS (SELECT DISTINCT * FROM answers),
l AS (SELECT 'at_least_one' AS target, at_least_one AS y, FALSE AS above FROM a
      UNION ALL SELECT 'at_least_two', at_least_two, at_least_two > at_least_one FROM a
      UNION ALL SELECT 'at_least_three', at_least_three, at_least_three > at_least_two FROM a)
SELECT target, count(y) AS n, avg(y) AS mean_value, stddev_pop(y) AS stddev_pop, min(y) AS min_value, max(y) AS max_value,
       count(*) FILTER (WHERE y = 0) AS n_zero, count(*) FILTER (WHERE above) AS n_above_previous
FROM l GROUP BY target
