-- Distinct impressions of known users counted per hour.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1)
SELECT hour AS hour, count(*) AS n_impressions
FROM imp JOIN usr USING (user_id) WHERE TRUE GROUP BY 1
