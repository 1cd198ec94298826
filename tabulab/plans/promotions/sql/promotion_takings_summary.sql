WITH used AS (
    SELECT market_size, promotion, sales_in_thousands AS x FROM promo_weeks
    WHERE promotion IN (1, 2, 3) AND isfinite(sales_in_thousands)
), segments AS (
    SELECT 'all' AS segment, promotion, x FROM used
    UNION ALL SELECT 'size=' || market_size, promotion, x FROM used WHERE market_size IS NOT NULL
)
SELECT segment, promotion, count(*) AS n, avg(x) AS mean, median(x) AS median
FROM segments GROUP BY ALL
