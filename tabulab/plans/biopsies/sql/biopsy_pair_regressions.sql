WITH cells AS (
    SELECT sample_id, diagnosis, feature, if(isfinite(stored), stored, NULL) AS x
    FROM biopsies
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (sample_id, diagnosis))))
), places AS (
    SELECT column_name AS feature, row_number() OVER () - 2 AS place FROM (DESCRIBE biopsies)
), placed AS (
    SELECT * FROM cells JOIN places USING (feature)
)
SELECT a.feature AS feature_x, b.feature AS feature_y, count(a.x + b.x) AS n,
    nullif(regr_slope(b.x, a.x), 'nan') AS slope,
    nullif(regr_intercept(b.x, a.x), 'nan') AS intercept, nullif(corr(a.x, b.x), 'nan') AS r
FROM placed a JOIN placed b ON a.sample_id = b.sample_id AND a.place < b.place
GROUP BY ALL
