WITH cells AS (
    SELECT sample_id, diagnosis, feature, if(isfinite(stored), stored, NULL) AS x
    FROM biopsies
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (sample_id, diagnosis))))
), places AS (
    SELECT column_name AS feature, row_number() OVER () - 2 AS place FROM (DESCRIBE biopsies)
), priorities AS (
    SELECT feature, row_number() OVER (ORDER BY regexp_matches(feature,
        '^(radius|perimeter|compactness|concave_points|texture_worst|area_worst)'), place
    )::INT AS priority
    FROM places WHERE place > 0
), ranked AS (
    SELECT * FROM cells JOIN priorities USING (feature)
), rivals AS (
    SELECT a.feature, b.feature AS partner, b.priority AS partner_priority, corr(a.x, b.x) AS r
    FROM ranked a JOIN ranked b ON a.sample_id = b.sample_id AND b.priority < a.priority
    GROUP BY ALL HAVING isfinite(r)
)
SELECT feature, priority, partner, r, coalesce(abs(r) > 0.9, false) AS dropped
FROM priorities LEFT JOIN rivals USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY abs(r) DESC, partner_priority) = 1
