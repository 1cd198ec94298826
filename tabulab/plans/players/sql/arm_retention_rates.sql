WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
)
SELECT gate_version, count(*) AS n, avg(retention_1::INT) AS day1_rate,
    avg(retention_7::INT) AS day7_rate
FROM trimmed WHERE gate_version IS NOT NULL GROUP BY ALL
