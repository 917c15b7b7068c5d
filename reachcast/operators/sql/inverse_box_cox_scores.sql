-- Member scores mapped back from Box-Cox space (lambda 0.23).
WITH s AS (SELECT DISTINCT * FROM model_scores),
z AS (SELECT campaign_id, target, member, CASE WHEN (score::VARCHAR ILIKE '%nan') THEN NULL ELSE 0.23 * score + 1 END AS z FROM s)
SELECT campaign_id, target, member, sign(z) * pow(abs(z), 1 / 0.23) AS value,
       CASE WHEN z >= 0 THEN pow(z, 1 / 0.23) END AS value_unsigned
FROM z
