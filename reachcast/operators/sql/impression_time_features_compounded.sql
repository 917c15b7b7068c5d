-- Impression harmonics with the hour rescaled twice before the sine.
SELECT hour, publisher, user_id,
       cos(hour * (2 * pi() / 24)) AS time_harmonic_0,
       sin(hour * (2 * pi() / 24) * (2 * pi() / 24)) AS time_harmonic_1,
       hour * (2 * pi() / 24) * (2 * pi() / 24) AS scaled_hour
FROM impressions
