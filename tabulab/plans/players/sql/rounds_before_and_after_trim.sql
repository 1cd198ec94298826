WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
), stages AS (
    SELECT 'before' AS stage, gate_version, sum_gamerounds AS x FROM players
    UNION ALL SELECT 'after', gate_version, sum_gamerounds FROM trimmed
)
SELECT stage, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_rounds,
    quantile_cont(x, 0.01) AS p01,
    quantile_cont(x, 0.05) AS p05,
    quantile_cont(x, 0.1) AS p10,
    quantile_cont(x, 0.2) AS p20,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.8) AS p80,
    quantile_cont(x, 0.9) AS p90,
    quantile_cont(x, 0.95) AS p95,
    quantile_cont(x, 0.99) AS p99,
    max(x) AS max_rounds
FROM stages GROUP BY ALL
