-- One row per audience list entry.
WITH c0 AS (SELECT *, list_transform(string_split(publishers, ','), lambda x: trim(x)) AS ptoks,
              list_transform(string_split(user_ids, ','), lambda x: trim(x)) AS utoks FROM campaigns),
v AS (SELECT campaign_id, cpm, hour_start, hour_end, audience_size, publishers, user_ids,
             list_transform(ptoks, lambda x: TRY_CAST(x AS BIGINT)) AS pubs,
             list_transform(utoks, lambda x: TRY_CAST(x AS BIGINT)) AS uids
      FROM c0
      WHERE publishers IS NOT NULL AND trim(publishers) <> '' AND user_ids IS NOT NULL AND trim(user_ids) <> ''
        AND list_bool_and(list_transform(ptoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
        AND list_bool_and(list_transform(utoks, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
SELECT campaign_id, (generate_subscripts(uids, 1) - 1)::INTEGER AS entry, unnest(uids) AS user_id FROM v
