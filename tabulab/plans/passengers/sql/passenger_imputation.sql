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
)
SELECT source, passenger_id, age_filled, fare_filled, embarked_filled FROM filled
