-- Labels under Box-Cox with lambda 0.23.
SELECT campaign_id, (pow(at_least_one, 0.23) - 1) / 0.23 AS at_least_one, (pow(at_least_two, 0.23) - 1) / 0.23 AS at_least_two,
       (pow(at_least_three, 0.23) - 1) / 0.23 AS at_least_three
FROM (SELECT DISTINCT * FROM answers)
