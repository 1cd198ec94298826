WITH cells AS (
    SELECT sample_id, diagnosis, feature, if(isfinite(stored), stored, NULL) AS x
    FROM biopsies
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (sample_id, diagnosis))))
), usable AS (
    SELECT * FROM cells WHERE diagnosis IN ('B', 'M')
    QUALIFY count(*) FILTER (x >= 0) OVER (PARTITION BY sample_id) = 30
), sums AS (
    SELECT feature, sum(x) AS observed,
        count(*) / sum(count(*)) OVER own * sum(sum(x)) OVER own AS expected
    FROM usable WHERE NOT regexp_matches(feature,
        '^(radius|perimeter|compactness|concave_points|texture_worst|area_worst)')
    GROUP BY feature, diagnosis WINDOW own AS (PARTITION BY feature)
), scores AS (
    SELECT feature, sum((observed - expected) ** 2 / nullif(expected, 0)) AS score
    FROM sums GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, feature)::INT AS place,
    place <= 5 AS selected
FROM scores
