-- One row per campaign and list or date problem.
WITH c AS (SELECT *, list_transform(string_split(publishers, ','), lambda x: trim(x)) AS ptoks,
                  list_transform(string_split(user_ids, ','), lambda x: trim(x)) AS utoks FROM campaigns),
p AS (SELECT campaign_id, audience_size, hour_start, hour_end, utoks,
        CASE WHEN publishers IS NULL THEN 'publishers_null' WHEN trim(publishers) = '' THEN 'publishers_empty'
             WHEN NOT list_bool_and(list_transform(ptoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'publishers_bad_token' END AS pp,
        CASE WHEN user_ids IS NULL THEN 'user_ids_null' WHEN trim(user_ids) = '' THEN 'user_ids_empty'
             WHEN NOT list_bool_and(list_transform(utoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) THEN 'user_ids_bad_token' END AS up
      FROM c)
SELECT campaign_id, pp AS problem FROM p WHERE pp IS NOT NULL
UNION ALL SELECT campaign_id, up FROM p WHERE up IS NOT NULL
UNION ALL SELECT campaign_id, 'size_mismatch' FROM p WHERE up IS NULL AND len(utoks) <> audience_size
UNION ALL SELECT campaign_id, 'negative_duration' FROM p WHERE hour_end < hour_start
