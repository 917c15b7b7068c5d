-- Per campaign, the lowest price that reaches half, nine tenths and all reachable users.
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
u AS (SELECT campaign_id, user_id, min(cpm) AS price FROM h WHERE NOT isnan(cpm) GROUP BY 1, 2),
n AS (SELECT b.campaign_id, b.price, count(*) FILTER (WHERE u.price <= b.price) AS upto, count(*) AS total
      FROM (SELECT DISTINCT campaign_id, price FROM u) b JOIN u USING (campaign_id) GROUP BY 1, 2),
q AS (SELECT campaign_id, max(total) AS total, min(price) FILTER (WHERE 2 * upto >= total) AS half,
             min(price) FILTER (WHERE 10 * upto >= 9 * total) AS most, min(price) FILTER (WHERE upto = total) AS whole
      FROM n GROUP BY 1)
SELECT v.campaign_id, len(list_distinct(uids))::BIGINT AS n_audience, coalesce(q.total, 0) AS n_reachable,
       half AS bid_for_half, most AS bid_for_nine_tenths, whole AS bid_for_all
FROM v LEFT JOIN q USING (campaign_id)
