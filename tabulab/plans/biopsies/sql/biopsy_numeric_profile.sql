WITH cells AS (
    SELECT sample_id, diagnosis, feature, if(isfinite(stored), stored, NULL) AS x
    FROM biopsies
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (sample_id, diagnosis))))
)
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM cells GROUP BY ALL
