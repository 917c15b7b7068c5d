-- How many users received exactly and at least f distinct impressions.
WITH imp AS (SELECT DISTINCT hour, cpm, publisher, user_id, received_at FROM impressions),
f AS (SELECT user_id, count(*) AS frequency FROM imp GROUP BY user_id),
h AS (SELECT frequency, count(*) AS n_users FROM f GROUP BY frequency)
SELECT frequency, n_users, sum(n_users) OVER (ORDER BY frequency DESC) AS n_users_at_least FROM h
