WITH cells AS (
    SELECT sample_id, diagnosis, feature, if(isfinite(stored), stored, NULL) AS x
    FROM biopsies
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (sample_id, diagnosis))))
), samples AS (
    SELECT diagnosis, diagnosis IN ('B', 'M') AND count(*) FILTER (x >= 0) = 30 AS usable
    FROM cells GROUP BY sample_id, diagnosis
)
SELECT diagnosis, count(*) AS n, count(*) FILTER (usable IS NOT TRUE) AS unusable
FROM samples GROUP BY ALL
