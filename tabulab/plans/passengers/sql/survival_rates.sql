WITH traits AS (
    SELECT survived, pclass::VARCHAR AS pclass, sex, sibsp::VARCHAR AS sibsp,
        parch::VARCHAR AS parch, (sibsp + parch + 1)::VARCHAR AS family_size,
        if(sibsp + parch = 0, '1', '0') AS is_alone,
        coalesce(embarked, (SELECT embarked FROM passengers_train WHERE embarked IS NOT NULL
            GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked,
        CASE WHEN found IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major',
                'Mlle', 'Mme', 'Ms', 'Rev', 'Sir', 'Jonkheer', 'Dona') THEN 'Rare'
            ELSE found END AS title
    FROM (
        SELECT *, nullif(regexp_extract(full_name, '([A-Za-z]+)\.', 1), '') AS found
        FROM passengers_train
    )
), rates AS (
    SELECT factor, level_text, count(*) AS n, avg(survived) AS survival_rate
    FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE survived) INTO NAME factor VALUE level_text)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY factor ORDER BY survival_rate DESC, level_text)::INT AS place
FROM rates
