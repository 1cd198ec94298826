WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND date_time NOT LIKE '0000%' THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS t
    FROM rentals_train
)
SELECT DISTINCT dayname(t) AS weekday, dense_rank() OVER (ORDER BY dayname(t)) - 1 AS code,
    dayofweek(t)::INT AS weekday_no
FROM timed WHERE t IS NOT NULL
