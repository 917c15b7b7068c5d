-- Per known user and day with traffic: the day's counts and the user profile over all days up to and including it.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
        FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1),
j AS (SELECT i.*, floor(i.hour / 24.0)::BIGINT AS day FROM imp i JOIN usr u USING (user_id)),
d AS (SELECT user_id, day, count(*) AS n_impressions, count(DISTINCT publisher) AS n_publishers FROM j GROUP BY 1, 2)
SELECT d.user_id, d.day, d.n_impressions, d.n_publishers,
       avg(j.cpm) AS user_mean_cpm,
       avg(CASE WHEN (floor(j.hour / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END) AS user_mean_is_weekend,
       avg(j.hour % 24) AS user_mean_time,
       avg(cos(j.hour * (2 * pi() / 24))) AS user_mean_time_harmonic_0,
       avg(sin(j.hour * (2 * pi() / 24))) AS user_mean_time_harmonic_1,
       avg(j.publisher) AS user_mean_publisher,
       count(DISTINCT j.publisher) AS user_unique_publishers_cnt
FROM d JOIN j ON j.user_id = d.user_id AND j.day <= d.day
GROUP BY d.user_id, d.day, d.n_impressions, d.n_publishers
