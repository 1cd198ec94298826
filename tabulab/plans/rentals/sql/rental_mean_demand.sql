WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND date_time NOT LIKE '0000%' THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS t
    FROM rentals_train
), factors AS (
    SELECT total_count,
        year(t)::VARCHAR AS "year",
        month(t)::VARCHAR AS "month",
        day(t)::VARCHAR AS "day",
        hour(t)::VARCHAR AS "hour",
        season::VARCHAR AS "season",
        holiday::VARCHAR AS "holiday",
        workingday::VARCHAR AS "workingday",
        weather::VARCHAR AS "weather",
        season || ',' || hour(t) AS "season,hour",
        holiday || ',' || hour(t) AS "holiday,hour",
        dayname(t) || ',' || hour(t) AS "weekday,hour",
        weather || ',' || hour(t) AS "weather,hour",
        weather || ',' || month(t) AS "weather,month"
    FROM timed WHERE total_count >= 0
)
SELECT breakdown, levels, count(*) AS n, avg(total_count) AS mean_count
FROM (UNPIVOT factors ON COLUMNS(* EXCLUDE total_count) INTO NAME breakdown VALUE levels)
GROUP BY ALL
