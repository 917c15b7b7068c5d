-- Audience means per campaign, one vote per list entry.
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
uprof AS (
  SELECT u.user_id, u.sex, u.age, u.city_id, p.user_mean_cpm, p.user_mean_is_weekend, p.user_mean_time,
         p.user_mean_time_harmonic_0, p.user_mean_time_harmonic_1, p.user_mean_publisher, p.user_unique_publishers_cnt
  FROM usr u LEFT JOIN (
    SELECT user_id, avg(cpm) AS user_mean_cpm,
           avg(CASE WHEN (floor(hour / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END) AS user_mean_is_weekend,
           avg(hour % 24) AS user_mean_time,
           avg(cos(hour * (2 * pi() / 24))) AS user_mean_time_harmonic_0,
           avg(sin(hour * (2 * pi() / 24))) AS user_mean_time_harmonic_1,
           avg(publisher) AS user_mean_publisher, count(DISTINCT publisher) AS user_unique_publishers_cnt
    FROM imp JOIN usr USING (user_id) GROUP BY user_id) p USING (user_id)),
am AS (SELECT m.campaign_id, avg(sex) AS sex, avg(age) AS age, avg(city_id) AS city_id,
         avg(user_mean_cpm) AS user_mean_cpm, avg(user_mean_is_weekend) AS user_mean_is_weekend,
         avg(user_mean_time) AS user_mean_time, avg(user_mean_time_harmonic_0) AS user_mean_time_harmonic_0,
         avg(user_mean_time_harmonic_1) AS user_mean_time_harmonic_1, avg(user_mean_publisher) AS user_mean_publisher,
         avg(user_unique_publishers_cnt) AS user_unique_publishers_cnt
  FROM (SELECT campaign_id, unnest(uids) AS user_id FROM v) m LEFT JOIN uprof USING (user_id) GROUP BY m.campaign_id)
SELECT * FROM am
