WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND date_time NOT LIKE '0000%' THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS t
    FROM (
        SELECT 'train' AS source, * FROM rentals_train
        UNION ALL BY NAME SELECT 'test' AS source, * FROM rentals_test
    )
)
SELECT source, reading_id, season, holiday, workingday, weather,
    try_cast(trunc(air_temp) AS BIGINT) AS air_temp, try_cast(trunc(atemp) AS BIGINT) AS atemp,
    humidity, if(isfinite(windspeed), windspeed, NULL) AS windspeed,
    year(t)::INT AS year_no, month(t)::INT AS month_no, day(t)::INT AS day_no,
    dayofweek(t)::INT AS weekday_no, hour(t)::INT AS hour_no, dayname(t) AS weekday_name
FROM timed
