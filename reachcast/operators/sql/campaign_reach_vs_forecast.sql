-- Per run, campaign and target: forecast, label, reach observed in the log and three log errors.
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
k AS (SELECT a.campaign_id, a.user_id, count(*) AS k FROM a JOIN v USING (campaign_id) JOIN imp i ON i.user_id = a.user_id
          AND list_contains(v.pubs, i.publisher) AND i.hour >= v.hour_start AND i.hour <= v.hour_end AND i.cpm IS NOT NULL AND i.cpm <= v.cpm
          GROUP BY 1, 2),
r AS (SELECT campaign_id, count(*) FILTER (WHERE k >= 1) AS r1, count(*) FILTER (WHERE k >= 2) AS r2, count(*) FILTER (WHERE k >= 3) AS r3 FROM k GROUP BY 1),
obs AS (SELECT v.campaign_id, len(list_distinct(uids))::BIGINT AS n_audience, coalesce(r1, 0) / len(list_distinct(uids)) AS at_least_one,
       coalesce(r2, 0) / len(list_distinct(uids)) AS at_least_two, coalesce(r3, 0) / len(list_distinct(uids)) AS at_least_three
FROM v LEFT JOIN r USING (campaign_id)),
f AS (SELECT DISTINCT * FROM forecasts),
ans AS (SELECT DISTINCT * FROM answers),
pl AS (SELECT f.run_id, f.campaign_id, 'at_least_one' AS target, f.at_least_one AS p, ans.at_least_one AS y FROM f JOIN ans USING (campaign_id)
       UNION ALL SELECT f.run_id, f.campaign_id, 'at_least_two', f.at_least_two, ans.at_least_two FROM f JOIN ans USING (campaign_id)
       UNION ALL SELECT f.run_id, f.campaign_id, 'at_least_three', f.at_least_three, ans.at_least_three FROM f JOIN ans USING (campaign_id)),
ol AS (SELECT campaign_id, 'at_least_one' AS target, at_least_one AS o FROM obs
       UNION ALL SELECT campaign_id, 'at_least_two', at_least_two FROM obs
       UNION ALL SELECT campaign_id, 'at_least_three', at_least_three FROM obs),
j AS (SELECT pl.run_id, pl.campaign_id, pl.target,
             CASE WHEN isnan(pl.p) THEN NULL ELSE pl.p END AS p,
             CASE WHEN isnan(pl.y) THEN NULL ELSE pl.y END AS y, ol.o
      FROM pl LEFT JOIN ol ON ol.campaign_id = pl.campaign_id AND ol.target = pl.target)
SELECT run_id, campaign_id, target, p AS forecast, y AS label, o AS observed,
       CASE WHEN (p + 0.005) / (y + 0.005) > 0 THEN abs(ln((p + 0.005) / (y + 0.005))) END AS forecast_error,
       CASE WHEN (o + 0.005) / (y + 0.005) > 0 THEN abs(ln((o + 0.005) / (y + 0.005))) END AS observed_error,
       CASE WHEN (p + 0.005) / (o + 0.005) > 0 THEN abs(ln((p + 0.005) / (o + 0.005))) END AS forecast_vs_observed_error
FROM j
