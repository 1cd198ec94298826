WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
), stages AS (
    SELECT 'before' AS stage, gate_version, sum_gamerounds AS x FROM players
    UNION ALL SELECT 'after', gate_version, sum_gamerounds FROM trimmed
), arms AS (
    SELECT stage, gate_version, x FROM stages
    WHERE gate_version IN ('gate_30', 'gate_40') AND x IS NOT NULL
), boxes AS (
    SELECT stage, gate_version, count(*) AS n, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM arms GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM arms JOIN boxes USING (stage, gate_version)
)
SELECT stage, gate_version, n, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
