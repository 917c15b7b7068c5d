-- Fold of each labelled campaign: a seeded md5 hash of its id, modulo 5.
SELECT campaign_id, (('0x' || substr(md5(concat('42:', campaign_id)), 1, 8))::BIGINT % 5)::INTEGER AS fold
FROM campaigns WHERE campaign_id IN (SELECT campaign_id FROM answers)
