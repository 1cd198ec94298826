WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND date_time NOT LIKE '0000%' THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS t
    FROM (
        SELECT 'train' AS source, * FROM rentals_train
        UNION ALL BY NAME SELECT 'test' AS source, * FROM rentals_test
    )
)
SELECT source, reading_id, station_id, t AS reading_time, total_count,
    row_number() OVER (ORDER BY t NULLS LAST, source, reading_id) AS place
FROM timed
