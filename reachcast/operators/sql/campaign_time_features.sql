-- Calendar features of every campaign.
WITH v AS (SELECT * FROM campaigns),
cal AS (SELECT campaign_id, hour_end - hour_start AS duration, len(string_split(publishers, ','))::INTEGER AS publishers_size,
         hour_start % 24 AS time_start, hour_end % 24 AS time_end,
         floor(hour_start / 24.0)::BIGINT % 7 + 1 AS day_of_week_start, floor(hour_end / 24.0)::BIGINT % 7 + 1 AS day_of_week_end,
         CASE WHEN (floor(hour_start / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END AS day_start_is_weekend,
         CASE WHEN (floor(hour_end / 24.0)::BIGINT % 7 + 1) IN (6, 7) THEN 1 ELSE 0 END AS day_end_is_weekend,
         cos(hour_start * (2 * pi() / 24)) AS time_start_harmonic_0, sin(hour_start * (2 * pi() / 24)) AS time_start_harmonic_1,
         cos(hour_end * (2 * pi() / 24)) AS time_end_harmonic_0, sin(hour_end * (2 * pi() / 24)) AS time_end_harmonic_1,
         cpm, hour_start AS hour_start, hour_end AS hour_end, audience_size FROM v)
SELECT campaign_id, duration, time_start, time_end, day_of_week_start, day_of_week_end, day_start_is_weekend, day_end_is_weekend, time_start_harmonic_0, time_start_harmonic_1, time_end_harmonic_0, time_end_harmonic_1 FROM cal
