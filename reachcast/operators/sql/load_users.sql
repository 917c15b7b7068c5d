-- One row per user id whose records all agree.
SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1
