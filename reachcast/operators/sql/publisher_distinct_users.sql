-- Per publisher: distinct known users and distinct impressions of them.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1)
SELECT publisher, count(DISTINCT user_id) AS n_users, count(*) AS n_impressions
FROM imp JOIN usr USING (user_id) GROUP BY publisher
