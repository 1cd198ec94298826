WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
), day1 AS (
    SELECT retention_1 AS retained, count(*) AS day1_count FROM trimmed GROUP BY ALL
), day7 AS (
    SELECT retention_7 AS retained, count(*) AS day7_count FROM trimmed GROUP BY ALL
)
SELECT retained, day1_count, day7_count,
    day1_count / (SELECT count(*) FROM trimmed) AS day1_ratio,
    day7_count / (SELECT count(*) FROM trimmed) AS day7_ratio
FROM day1 FULL JOIN day7 USING (retained) WHERE retained IS NOT NULL
