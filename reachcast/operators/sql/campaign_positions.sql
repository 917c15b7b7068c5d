-- Position of each campaign in campaign_id order.
SELECT campaign_id, (row_number() OVER (ORDER BY campaign_id) - 1)::BIGINT AS position FROM campaigns
