SELECT gate_version, sum_gamerounds, count(*) AS n
FROM players WHERE sum_gamerounds IN (30, 40) AND gate_version IS NOT NULL GROUP BY ALL
