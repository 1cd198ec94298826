WITH bins AS (
    SELECT range::INT AS bin, (300 + 100 * range)::DOUBLE AS edge_low FROM range(6)
), counts AS (
    SELECT bin, edge_low, edge_low + 100 AS edge_high, count(principal) AS n
    FROM bins LEFT JOIN loans
        ON principal >= edge_low AND (principal < edge_low + 100 OR (bin = 5 AND principal = 900))
    GROUP BY ALL
)
SELECT *, n / (100 * sum(n) OVER ()) AS density FROM counts
