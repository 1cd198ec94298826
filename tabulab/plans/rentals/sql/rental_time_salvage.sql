WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND date_time NOT LIKE '0000%' THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS t
    FROM rentals_train
), pieces AS (
    SELECT *, regexp_split_to_array(date_time, '[-:\s]+') AS fields FROM timed WHERE t IS NULL
)
SELECT reading_id, date_time,
    try_cast(fields[1] AS DOUBLE) AS year_no, try_cast(fields[2] AS DOUBLE) AS month_no,
    try_cast(fields[3] AS DOUBLE) AS day_no, try_cast(fields[4] AS DOUBLE) AS hour_no
FROM pieces
