-- Every campaign with its labels, or nulls when unlabelled.
WITH a AS (SELECT DISTINCT * FROM answers)
SELECT c.campaign_id, a.campaign_id IS NOT NULL AS labelled, a.at_least_one, a.at_least_two, a.at_least_three
FROM campaigns c LEFT JOIN a USING (campaign_id)
