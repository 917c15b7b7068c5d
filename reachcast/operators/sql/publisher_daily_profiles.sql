-- Per publisher and day with traffic: the day's counts and the profile over all days up to and including it.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
        FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1),
j AS (SELECT i.*, floor(i.hour / 24.0)::BIGINT AS day, u.sex, u.age, u.city_id FROM imp i JOIN usr u USING (user_id)),
d AS (SELECT publisher, day, count(*) AS n_impressions, count(DISTINCT user_id) AS n_users FROM j GROUP BY 1, 2)
SELECT d.publisher, d.day, d.n_impressions, d.n_users,
       avg(j.hour % 24) AS publisher_mean_time,
       avg(cos(j.hour * (2 * pi() / 24))) AS publisher_mean_time_harmonic_0,
       avg(sin(j.hour * (2 * pi() / 24))) AS publisher_mean_time_harmonic_1,
       avg(CASE WHEN (floor(j.hour / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END) AS publisher_mean_is_weekend,
       avg(j.cpm) AS publisher_mean_cpm,
       avg(j.user_id::DOUBLE) AS publisher_mean_user_id,
       avg(j.sex) AS publisher_mean_sex,
       avg(j.age) AS publisher_mean_age,
       avg(j.city_id) AS publisher_mean_city_id,
       count(DISTINCT j.user_id) AS publisher_unique_users_cnt
FROM d JOIN j ON j.publisher = d.publisher AND j.day <= d.day
GROUP BY d.publisher, d.day, d.n_impressions, d.n_users
