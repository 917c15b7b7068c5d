-- Forecasts bounded to [0, 1], missing values kept missing.
WITH f AS (SELECT DISTINCT * FROM forecasts)
SELECT run_id, campaign_id,
       CASE WHEN at_least_one IS NULL OR (at_least_one::VARCHAR ILIKE '%nan') THEN NULL ELSE least(greatest(at_least_one, 0), 1) END AS at_least_one,
       CASE WHEN at_least_two IS NULL OR (at_least_two::VARCHAR ILIKE '%nan') THEN NULL ELSE least(greatest(at_least_two, 0), 1) END AS at_least_two,
       CASE WHEN at_least_three IS NULL OR (at_least_three::VARCHAR ILIKE '%nan') THEN NULL ELSE least(greatest(at_least_three, 0), 1) END AS at_least_three
FROM f
