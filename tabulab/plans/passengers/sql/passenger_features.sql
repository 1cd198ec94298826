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
), features AS (
    SELECT source, passenger_id, survived, pclass,
        list_position(['male', 'female'], sex) - 1 AS sex_code,
        (age_filled > 16)::INT + (age_filled > 32)::INT + (age_filled > 48)::INT
            + (age_filled > 64)::INT AS age_band,
        (fare_filled > 7.91)::INT + (fare_filled > 14.454)::INT
            + (fare_filled > 31)::INT AS fare_band,
        list_position(['S', 'C', 'Q'], embarked_filled) - 1 AS port_code,
        CASE WHEN title IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major',
                'Mlle', 'Mme', 'Ms', 'Rev', 'Sir', 'Jonkheer', 'Dona') THEN 5
            ELSE coalesce(list_position(['Mr', 'Miss', 'Mrs', 'Master'], title), 0) END AS title_code,
        (sibsp + parch = 0)::INT AS is_alone, age_band * pclass AS age_class
    FROM (SELECT *, nullif(regexp_extract(full_name, '([A-Za-z]+)\.', 1), '') AS title FROM filled)
)
SELECT * FROM features
