SELECT 'embarked,survived,sex' AS breakdown, embarked || ',' || survived || ',' || sex AS levels,
    count(*) AS n, avg(fare) AS mean_fare
FROM passengers_train WHERE isfinite(fare) AND levels IS NOT NULL GROUP BY ALL
