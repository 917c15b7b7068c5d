-- Distinct impressions of known users with their demographics.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
        FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1)
SELECT i.hour, i.cpm, i.publisher, i.user_id, i.received_at, u.sex, u.age, u.city_id
FROM imp i JOIN usr u USING (user_id)
