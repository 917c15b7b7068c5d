-- The log ordered by hour with a total tie order, and each row's rank.
SELECT row_number() OVER (ORDER BY hour, received_at, publisher, user_id, cpm NULLS FIRST)::BIGINT AS rank,
       hour, cpm, publisher, user_id, received_at
FROM impressions
