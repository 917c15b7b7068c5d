-- Per day: distinct impressions, users and publishers.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions)
SELECT floor(hour / 24.0)::BIGINT AS day, floor(hour / 24.0)::BIGINT % 7 + 1 AS day_of_week,
       count(*) AS n_impressions, count(DISTINCT user_id) AS n_users, count(DISTINCT publisher) AS n_publishers
FROM imp GROUP BY 1, 2
