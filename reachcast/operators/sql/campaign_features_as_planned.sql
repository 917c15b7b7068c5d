-- The 36 campaign features from the impressions received before each campaign was planned.
WITH c0 AS (SELECT *, list_transform(string_split(publishers, ','), lambda x: trim(x)) AS ptoks,
              list_transform(string_split(user_ids, ','), lambda x: trim(x)) AS utoks FROM campaigns),
v AS (SELECT campaign_id, cpm, hour_start, hour_end, audience_size, publishers, user_ids,
             list_transform(ptoks, lambda x: TRY_CAST(x AS BIGINT)) AS pubs,
             list_transform(utoks, lambda x: TRY_CAST(x AS BIGINT)) AS uids
      FROM c0
      WHERE publishers IS NOT NULL AND trim(publishers) <> '' AND user_ids IS NOT NULL AND trim(user_ids) <> ''
        AND list_bool_and(list_transform(ptoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
        AND list_bool_and(list_transform(utoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
plan AS (SELECT DISTINCT campaign_id, planned_at FROM campaign_plans),
imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
        FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1),
log AS (SELECT *, hour % 24 AS time, cos(hour * (2 * pi() / 24)) AS h0, sin(hour * (2 * pi() / 24)) AS h1,
               CASE WHEN (floor(hour / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END AS weekend
        FROM imp JOIN usr USING (user_id)),
um AS (SELECT campaign_id, planned_at, unnest(uids) AS user_id FROM v JOIN plan USING (campaign_id)),
up AS (SELECT campaign_id, user_id, avg(cpm) AS user_mean_cpm, avg(weekend) AS user_mean_is_weekend, avg(time) AS user_mean_time,
              avg(h0) AS user_mean_time_harmonic_0, avg(h1) AS user_mean_time_harmonic_1, avg(publisher) AS user_mean_publisher,
              count(DISTINCT publisher) AS user_unique_publishers_cnt
       FROM (SELECT DISTINCT * FROM um) JOIN log USING (user_id) WHERE received_at < planned_at GROUP BY ALL),
am AS (SELECT campaign_id, avg(sex) AS sex, avg(age) AS age, avg(city_id) AS city_id,
              avg(user_mean_cpm) AS user_mean_cpm, avg(user_mean_is_weekend) AS user_mean_is_weekend,
              avg(user_mean_time) AS user_mean_time, avg(user_mean_time_harmonic_0) AS user_mean_time_harmonic_0,
              avg(user_mean_time_harmonic_1) AS user_mean_time_harmonic_1, avg(user_mean_publisher) AS user_mean_publisher,
              avg(user_unique_publishers_cnt) AS user_unique_publishers_cnt
       FROM um LEFT JOIN usr USING (user_id) LEFT JOIN up USING (campaign_id, user_id) GROUP BY campaign_id),
pm0 AS (SELECT campaign_id, planned_at, unnest(pubs) AS publisher FROM v JOIN plan USING (campaign_id)),
pp AS (SELECT campaign_id, publisher, avg(time) AS publisher_mean_time, avg(h0) AS publisher_mean_time_harmonic_0,
              avg(h1) AS publisher_mean_time_harmonic_1, avg(weekend) AS publisher_mean_is_weekend, avg(cpm) AS publisher_mean_cpm,
              avg(user_id::DOUBLE) AS publisher_mean_user_id, avg(sex) AS publisher_mean_sex, avg(age) AS publisher_mean_age,
              avg(city_id) AS publisher_mean_city_id, count(DISTINCT user_id) AS publisher_unique_users_cnt
       FROM (SELECT DISTINCT * FROM pm0) JOIN log USING (publisher) WHERE received_at < planned_at GROUP BY ALL),
pm AS (SELECT campaign_id, avg(publisher_mean_time) AS publisher_mean_time,
              avg(publisher_mean_time_harmonic_0) AS publisher_mean_time_harmonic_0,
              avg(publisher_mean_time_harmonic_1) AS publisher_mean_time_harmonic_1,
              avg(publisher_mean_is_weekend) AS publisher_mean_is_weekend, avg(publisher_mean_cpm) AS publisher_mean_cpm,
              avg(publisher_mean_user_id) AS publisher_mean_user_id, avg(publisher_mean_sex) AS publisher_mean_sex,
              avg(publisher_mean_age) AS publisher_mean_age, avg(publisher_mean_city_id) AS publisher_mean_city_id,
              avg(publisher_unique_users_cnt) AS publisher_unique_users_cnt
       FROM pm0 LEFT JOIN pp USING (campaign_id, publisher) GROUP BY campaign_id),
cal AS (SELECT campaign_id, hour_end - hour_start AS duration, len(string_split(publishers, ','))::INTEGER AS publishers_size,
         hour_start % 24 AS time_start, hour_end % 24 AS time_end,
         floor(hour_start / 24.0)::BIGINT % 7 + 1 AS day_of_week_start, floor(hour_end / 24.0)::BIGINT % 7 + 1 AS day_of_week_end,
         CASE WHEN (floor(hour_start / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END AS day_start_is_weekend,
         CASE WHEN (floor(hour_end / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END AS day_end_is_weekend,
         cos(hour_start * (2 * pi() / 24)) AS time_start_harmonic_0, sin(hour_start * (2 * pi() / 24)) AS time_start_harmonic_1,
         cos(hour_end * (2 * pi() / 24)) AS time_end_harmonic_0, sin(hour_end * (2 * pi() / 24)) AS time_end_harmonic_1,
         cpm, hour_start AS hour_start, hour_end AS hour_end, audience_size FROM v)
SELECT campaign_id, planned_at, duration, publishers_size, time_start, time_end, day_of_week_start, day_of_week_end, day_start_is_weekend, day_end_is_weekend, time_start_harmonic_0, time_start_harmonic_1, time_end_harmonic_0, time_end_harmonic_1, cpm, hour_start, hour_end, audience_size, sex, age, city_id, user_mean_cpm, user_mean_is_weekend, user_mean_time, user_mean_time_harmonic_0, user_mean_time_harmonic_1, user_mean_publisher, user_unique_publishers_cnt, publisher_mean_time, publisher_mean_time_harmonic_0, publisher_mean_time_harmonic_1, publisher_mean_is_weekend, publisher_mean_cpm, publisher_mean_user_id, publisher_mean_sex, publisher_mean_age, publisher_mean_city_id, publisher_unique_users_cnt FROM cal JOIN plan USING (campaign_id) JOIN am USING (campaign_id) JOIN pm USING (campaign_id)
