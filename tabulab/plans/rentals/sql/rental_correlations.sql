WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND date_time NOT LIKE '0000%' THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS t
    FROM rentals_train
), numbers AS (
    SELECT reading_id, season, holiday, workingday, weather, air_temp, atemp, humidity, windspeed,
        casual, registered, total_count,
        year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour
    FROM timed
), cells AS (
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE reading_id) INTO NAME name VALUE x)
    WHERE isfinite(x)
)
SELECT a.name AS variable_x, b.name AS variable_y, count(*) AS n,
    nullif(corr(a.x, b.x), 'nan') AS r
FROM cells a JOIN cells b USING (reading_id) GROUP BY ALL
