-- The submission run's forecasts, one row per campaign.
SELECT DISTINCT campaign_id, at_least_one, at_least_two, at_least_three FROM forecasts WHERE run_id = 'gbdt-l023'
