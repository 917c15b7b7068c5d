-- Validated label rows of known campaigns.
SELECT DISTINCT a.campaign_id, a.at_least_one, a.at_least_two, a.at_least_three
FROM answers a JOIN campaigns c USING (campaign_id)
WHERE a.at_least_one BETWEEN 0 AND 1 AND a.at_least_two BETWEEN 0 AND 1 AND a.at_least_three BETWEEN 0 AND 1
  AND a.at_least_two <= a.at_least_one AND a.at_least_three <= a.at_least_two
