WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
), flagged AS (
    SELECT gate_version, sum_gamerounds AS x,
        CASE retention_1 WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END AS day1,
        CASE retention_7 WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END AS day7
    FROM trimmed WHERE gate_version IS NOT NULL
), segments AS (
    SELECT *, 'all' AS breakdown, 'all' AS segment FROM flagged
    UNION ALL SELECT *, 'day_1', day1 FROM flagged WHERE day1 != 'nan'
    UNION ALL SELECT *, 'both_days', if(day1 = 'True' AND day7 = 'True', '1', '0') FROM flagged
    UNION ALL SELECT *, 'pattern', day1 || '-' || day7 FROM flagged
)
SELECT breakdown, gate_version, segment, count(*) AS n, median(x) AS median_rounds,
    avg(x) AS mean_rounds, stddev_samp(x) AS std_rounds, max(x) AS max_rounds
FROM segments GROUP BY ALL
