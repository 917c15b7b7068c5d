-- Per run: order breaks between targets, values outside [0, 1] and missing values.
WITH f AS (SELECT DISTINCT * FROM forecasts),
n AS (SELECT run_id,
             CASE WHEN (at_least_one::VARCHAR ILIKE '%nan') THEN NULL ELSE at_least_one END AS o,
             CASE WHEN (at_least_two::VARCHAR ILIKE '%nan') THEN NULL ELSE at_least_two END AS t,
             CASE WHEN (at_least_three::VARCHAR ILIKE '%nan') THEN NULL ELSE at_least_three END AS h FROM f)
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(t > o, FALSE) OR coalesce(h > t, FALSE)) AS n_not_monotone,
       count(*) FILTER (WHERE coalesce(o < 0 OR o > 1, FALSE) OR coalesce(t < 0 OR t > 1, FALSE) OR coalesce(h < 0 OR h > 1, FALSE)) AS n_out_of_range,
       count(*) FILTER (WHERE o IS NULL OR t IS NULL OR h IS NULL) AS n_missing
FROM n GROUP BY run_id
