-- Labels under the offset logarithm.
SELECT campaign_id, ln(at_least_one + 0.0001) AS at_least_one, ln(at_least_two + 0.0001) AS at_least_two,
       ln(at_least_three + 0.0001) AS at_least_three
FROM (SELECT DISTINCT * FROM answers)
