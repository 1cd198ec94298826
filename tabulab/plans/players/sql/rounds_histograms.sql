WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
), stages AS (
    SELECT 'before' AS stage, gate_version, sum_gamerounds AS x FROM players
    UNION ALL SELECT 'after', gate_version, sum_gamerounds FROM trimmed
), arms AS (
    SELECT stage, gate_version, x::DOUBLE AS x FROM stages
    WHERE gate_version IN ('gate_30', 'gate_40') AND x IS NOT NULL
), ranges AS (
    SELECT stage, gate_version, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM arms GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(10))::INT AS bin FROM ranges
)
SELECT r.stage, r.gate_version, bin, lo + bin * (hi - lo) / 10 AS edge_low,
    lo + (bin + 1) * (hi - lo) / 10 AS edge_high, count(x) AS n,
    count(x) * 10 / (total * (hi - lo)) AS density
FROM bins r LEFT JOIN arms v
    ON v.stage = r.stage AND v.gate_version = r.gate_version
        AND bin = least(floor(10 * (x - lo) / (hi - lo)), 9)
GROUP BY r.stage, r.gate_version, bin, lo, hi, total
