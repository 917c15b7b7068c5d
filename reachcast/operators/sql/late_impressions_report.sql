-- Per day: impressions arriving over an hour and over a day after their hour ended.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
l AS (SELECT floor(hour / 24.0)::BIGINT AS day,
             epoch_us(received_at) - epoch_us(TIMESTAMP '2026-03-02 00:00:00' + to_hours(hour + 1)) AS lag
      FROM imp)
SELECT day, count(*) AS n_impressions,
       count(*) FILTER (WHERE lag > 3600000000) AS n_late_hour,
       count(*) FILTER (WHERE lag > 86400000000) AS n_late_day,
       floor(max(lag) / 60000000.0)::BIGINT AS max_lag_minutes
FROM l GROUP BY day
