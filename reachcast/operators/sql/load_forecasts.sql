-- Distinct forecasts with NaN made null.
SELECT DISTINCT run_id, campaign_id,
       CASE WHEN (at_least_one::VARCHAR ILIKE '%nan') THEN NULL ELSE at_least_one END AS at_least_one,
       CASE WHEN (at_least_two::VARCHAR ILIKE '%nan') THEN NULL ELSE at_least_two END AS at_least_two,
       CASE WHEN (at_least_three::VARCHAR ILIKE '%nan') THEN NULL ELSE at_least_three END AS at_least_three
FROM forecasts
