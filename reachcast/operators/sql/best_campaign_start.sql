-- Per campaign, its reach as planned, the best reach of any start hour in the log, and the earliest such start.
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
h AS (SELECT DISTINCT campaign_id, a.user_id, i.hour, v.hour_start, v.hour_end FROM a JOIN v USING (campaign_id) JOIN imp i ON i.user_id = a.user_id
          AND list_contains(v.pubs, i.publisher) WHERE i.cpm <= v.cpm AND NOT isnan(i.cpm) AND NOT isnan(v.cpm) AND v.hour_end >= v.hour_start),
s AS (SELECT campaign_id, user_id, unnest(range(greatest(hour - hour_end + hour_start, (SELECT min(hour) FROM impressions)), hour + 1)) AS start FROM h),
r AS (SELECT campaign_id, start, count(DISTINCT user_id) AS reach FROM s GROUP BY 1, 2),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY reach DESC, start) = 1),
p AS (SELECT campaign_id, count(DISTINCT user_id) AS planned FROM h WHERE hour BETWEEN hour_start AND hour_end GROUP BY 1)
SELECT v.campaign_id, len(list_distinct(uids))::BIGINT AS n_audience, coalesce(planned, 0) AS n_planned,
       coalesce(reach, 0) AS n_best, start AS best_hour_start
FROM v LEFT JOIN b USING (campaign_id) LEFT JOIN p USING (campaign_id)
