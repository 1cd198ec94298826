SELECT gate_version, count(*) AS n, avg(sum_gamerounds) AS mean_rounds,
    max(sum_gamerounds) AS max_rounds, avg(retention_1::INT) AS day1_rate,
    avg(retention_7::INT) AS day7_rate
FROM (SELECT DISTINCT * FROM players) WHERE gate_version IS NOT NULL GROUP BY ALL
