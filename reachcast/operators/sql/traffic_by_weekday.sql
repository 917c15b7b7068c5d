-- Distinct impressions of known users counted per day_of_week.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1)
SELECT floor(hour / 24.0)::BIGINT % 7 + 1 AS day_of_week, count(*) AS n_impressions
FROM imp JOIN usr USING (user_id) WHERE hour < 168 GROUP BY 1
