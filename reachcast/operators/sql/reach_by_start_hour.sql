-- Labelled campaigns in start-hour order with raw and Box-Cox (0.26) reach.
WITH a AS (SELECT DISTINCT * FROM answers)
SELECT row_number() OVER (ORDER BY c.hour_start, c.campaign_id)::BIGINT AS rank, c.campaign_id, c.hour_start, a.at_least_one,
       (pow(a.at_least_one, 0.26) - 1) / 0.26 AS at_least_one_box_cox
FROM campaigns c JOIN a USING (campaign_id)
