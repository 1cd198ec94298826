WITH counts AS (
    SELECT total_count::DOUBLE AS x FROM rentals_train WHERE total_count >= 0
), ranges AS (
    SELECT count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM counts GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin FROM ranges
)
SELECT bin, lo + bin * (hi - lo) / 50 AS edge_low,
    lo + (bin + 1) * (hi - lo) / 50 AS edge_high, count(x) AS n,
    count(x) * 50 / (total * (hi - lo)) AS density
FROM bins r LEFT JOIN counts v
    ON bin = least(floor(50 * (x - lo) / (hi - lo)), 49)
GROUP BY bin, lo, hi, total
