WITH used AS (SELECT total_count::BIGINT AS x FROM rentals_train WHERE total_count >= 0),
edges AS (SELECT min(x) AS low, max(x) - 1 AS high FROM used),
bins AS (SELECT unnest(range(low, high)) AS bin_low FROM edges),
counts AS (SELECT least(x, high - 1) AS bin_low, count(*) AS n FROM used, edges WHERE x <= high GROUP BY 1)
SELECT bin_low, bin_low + 1 AS bin_high, coalesce(n, 0) AS n, coalesce(n, 0) / sum(n) OVER () AS density
FROM bins LEFT JOIN counts USING (bin_low)
