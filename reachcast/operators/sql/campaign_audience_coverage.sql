-- Known and seen shares of each campaign's audience.
WITH c0 AS (SELECT *, list_transform(string_split(publishers, ','), lambda x: trim(x)) AS ptoks,
              list_transform(string_split(user_ids, ','), lambda x: trim(x)) AS utoks FROM campaigns),
v AS (SELECT campaign_id, cpm, hour_start, hour_end, audience_size, publishers, user_ids,
             list_transform(ptoks, lambda x: TRY_CAST(x AS BIGINT)) AS pubs,
             list_transform(utoks, lambda x: TRY_CAST(x AS BIGINT)) AS uids
      FROM c0
      WHERE user_ids IS NOT NULL AND trim(user_ids) <> ''
        AND list_bool_and(list_transform(utoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
usr AS (SELECT user_id, any_value(sex) AS sex, any_value(age) AS age, any_value(city_id) AS city_id
        FROM (SELECT DISTINCT user_id, sex, age, city_id FROM users) GROUP BY user_id HAVING count(*) = 1),
seen AS (SELECT DISTINCT user_id FROM impressions),
a AS (SELECT DISTINCT campaign_id, user_id FROM (SELECT campaign_id, unnest(uids) AS user_id FROM v)),
s AS (SELECT a.campaign_id, count(*) AS n_distinct, count(usr.user_id) AS n_known,
          count(*) FILTER (WHERE usr.user_id IS NOT NULL AND seen.user_id IS NOT NULL) AS n_with_history
          FROM a LEFT JOIN usr ON usr.user_id = a.user_id LEFT JOIN seen ON seen.user_id = a.user_id GROUP BY a.campaign_id)
SELECT v.campaign_id, len(uids)::BIGINT AS n_entries, n_distinct, n_known, n_with_history, n_known / n_distinct AS known_share FROM v JOIN s USING (campaign_id)
