-- Impressions strictly inside hours 168 and 336.
SELECT hour, cpm, publisher, user_id, received_at FROM impressions WHERE hour > 168 AND hour < 336
