-- Per day and publisher: all rows, distinct rows and repeats.
WITH g AS (SELECT hour, cpm, publisher, user_id, received_at, count(*) AS c FROM impressions GROUP BY ALL)
SELECT floor(hour / 24.0)::BIGINT AS day, publisher, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       (sum(c) - count(*))::BIGINT AS n_repeats
FROM g GROUP BY 1, 2
