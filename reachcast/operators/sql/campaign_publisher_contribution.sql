-- Per campaign and listed publisher: users reached there, and those reached on no other.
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
a AS (SELECT DISTINCT campaign_id, user_id FROM (SELECT campaign_id, unnest(uids) AS user_id FROM v)),
h AS (SELECT a.campaign_id, a.user_id, i.publisher, i.cpm, v.cpm AS bid FROM a JOIN v USING (campaign_id) JOIN imp i ON i.user_id = a.user_id
          AND list_contains(v.pubs, i.publisher) AND i.hour >= v.hour_start AND i.hour <= v.hour_end AND i.cpm IS NOT NULL),
r AS (SELECT DISTINCT campaign_id, user_id, publisher FROM h WHERE cpm <= bid),
p AS (SELECT DISTINCT campaign_id, unnest(pubs) AS publisher FROM v)
SELECT p.campaign_id, p.publisher, count(r.user_id) AS n_reached,
       count(r.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.campaign_id = r.campaign_id AND o.user_id = r.user_id
                                                  AND o.publisher <> r.publisher)) AS n_only_here
FROM p LEFT JOIN r ON r.campaign_id = p.campaign_id AND r.publisher = p.publisher GROUP BY 1, 2
