-- Per known user: distinct publishers and distinct impressions.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1)
SELECT user_id, count(DISTINCT publisher) AS n_publishers, count(*) AS n_impressions
FROM imp JOIN usr USING (user_id) GROUP BY user_id
