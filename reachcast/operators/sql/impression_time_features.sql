-- Calendar features of every impression row.
SELECT hour, publisher, user_id,
       ((hour % 24) + 24) % 24 AS time,
       floor(hour / 24.0)::BIGINT % 7 + 1 AS day_of_week,
       CASE WHEN (floor(hour / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       cos(hour * (2 * pi() / 24)) AS time_harmonic_0,
       sin(hour * (2 * pi() / 24)) AS time_harmonic_1
FROM impressions
