WITH cells AS (
    SELECT sample_id, diagnosis, feature, if(isfinite(stored), stored, NULL) AS x
    FROM biopsies
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (sample_id, diagnosis))))
)
SELECT sample_id, feature,
    CASE WHEN feature LIKE '%mean' THEN 1 WHEN feature LIKE '%se' THEN 2 ELSE 3 END AS feature_block,
    diagnosis, (x - avg(x) OVER own) / nullif(stddev_samp(x) OVER own, 0) AS zscore,
    (x - avg(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0) AS mean_normalized
FROM cells WINDOW own AS (PARTITION BY feature)
