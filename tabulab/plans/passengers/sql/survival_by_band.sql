WITH passengers AS (
    SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare)
    FROM (
        SELECT 'train' AS source, * FROM passengers_train
        UNION ALL BY NAME SELECT 'test' AS source, * FROM passengers_test
    )
), filled AS (
    SELECT *,
        trunc(coalesce(age, if(sex IS NULL, NULL,
            floor(median(age) OVER (PARTITION BY source, sex, pclass) * 2 + 0.5) / 2
        )))::BIGINT AS age_filled,
        coalesce(fare, median(fare) OVER (PARTITION BY source)) AS fare_filled,
        coalesce(embarked, (SELECT embarked FROM passengers_train WHERE embarked IS NOT NULL
            GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked_filled
    FROM passengers
), measures AS (
    SELECT measure, x, survived FROM (
        UNPIVOT (SELECT survived, age_filled::DOUBLE AS age, fare FROM filled WHERE source = 'train')
        ON age, fare INTO NAME measure VALUE x
    )
), edges AS (
    SELECT measure, CASE measure
        WHEN 'age' THEN [lo + if(i = 0, -0.005, i) * (hi - lo) / 5 FOR i IN range(6)]
        ELSE quartiles END AS edge
    FROM (
        SELECT measure, min(x) AS lo, max(x) AS hi,
            quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]) AS quartiles
        FROM measures GROUP BY ALL
    )
), bands AS (
    SELECT measure, band, edge[band + 1] AS edge_low, edge[band + 2] AS edge_high
    FROM (SELECT *, unnest(range(len(edge) - 1))::INT AS band FROM edges)
)
SELECT b.*, count(x) AS n, avg(survived) AS survival_rate
FROM bands b LEFT JOIN measures m
    ON m.measure = b.measure AND x <= edge_high AND (x > edge_low OR band = 0)
GROUP BY ALL
