SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (UNPIVOT passengers_train ON survived, pclass, age, sibsp, parch, fare INTO NAME feature VALUE x)
WHERE isfinite(x) GROUP BY ALL
