-- Publisher profile means per campaign, one vote per list entry.
WITH c0 AS (SELECT *, list_transform(string_split(publishers, ','), lambda x: trim(x)) AS ptoks,
              list_transform(string_split(user_ids, ','), lambda x: trim(x)) AS utoks FROM campaigns),
v AS (SELECT campaign_id, cpm, hour_start, hour_end, audience_size, publishers, user_ids,
             list_transform(ptoks, lambda x: TRY_CAST(x AS BIGINT)) AS pubs,
             list_transform(utoks, lambda x: TRY_CAST(x AS BIGINT)) AS uids
      FROM c0
      WHERE publishers IS NOT NULL AND trim(publishers) <> '' AND user_ids IS NOT NULL AND trim(user_ids) <> ''
        AND list_bool_and(list_transform(ptoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
        AND list_bool_and(list_transform(utoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
        FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1),
pprof AS (
  SELECT publisher, avg(hour % 24) AS publisher_mean_time,
         avg(cos(hour * (2 * pi() / 24))) AS publisher_mean_time_harmonic_0,
         avg(sin(hour * (2 * pi() / 24))) AS publisher_mean_time_harmonic_1,
         avg(CASE WHEN (floor(hour / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END) AS publisher_mean_is_weekend,
         avg(cpm) AS publisher_mean_cpm, avg(user_id::DOUBLE) AS publisher_mean_user_id, avg(sex) AS publisher_mean_sex,
         avg(age) AS publisher_mean_age, avg(city_id) AS publisher_mean_city_id,
         count(DISTINCT user_id) AS publisher_unique_users_cnt
  FROM imp JOIN usr USING (user_id) GROUP BY publisher),
pm AS (SELECT m.campaign_id, avg(publisher_mean_time) AS publisher_mean_time,
         avg(publisher_mean_time_harmonic_0) AS publisher_mean_time_harmonic_0,
         avg(publisher_mean_time_harmonic_1) AS publisher_mean_time_harmonic_1,
         avg(publisher_mean_is_weekend) AS publisher_mean_is_weekend, avg(publisher_mean_cpm) AS publisher_mean_cpm,
         avg(publisher_mean_user_id) AS publisher_mean_user_id, avg(publisher_mean_sex) AS publisher_mean_sex,
         avg(publisher_mean_age) AS publisher_mean_age, avg(publisher_mean_city_id) AS publisher_mean_city_id,
         avg(publisher_unique_users_cnt) AS publisher_unique_users_cnt
  FROM (SELECT campaign_id, unnest(pubs) AS publisher FROM v) m LEFT JOIN pprof USING (publisher) GROUP BY m.campaign_id)
SELECT * FROM pm
