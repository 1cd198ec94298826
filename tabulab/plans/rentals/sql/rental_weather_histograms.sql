WITH readings AS (
    SELECT measure, x
    FROM (
        UNPIVOT (SELECT air_temp, atemp, humidity::DOUBLE AS humidity, windspeed FROM rentals_train)
        ON COLUMNS(*) INTO NAME measure VALUE x
    ) WHERE isfinite(x)
), ranges AS (
    SELECT measure, trunc(min(x))::BIGINT AS lo, trunc(max(x))::BIGINT AS hi
    FROM readings GROUP BY ALL
), bins AS (
    SELECT measure, hi, unnest(range(lo, hi)) AS bin_low FROM ranges
), counts AS (
    SELECT b.measure, bin_low, bin_low + 1 AS bin_high, count(x) AS n
    FROM bins b LEFT JOIN readings r ON r.measure = b.measure
        AND x >= bin_low AND (x < bin_low + 1 OR (x = hi AND hi = bin_low + 1))
    GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY measure), 0) AS density FROM counts
