WITH facets AS (
    SELECT age AS x, unnest(['survived', 'pclass,survived', 'pclass,sex']) AS breakdown,
        unnest([survived::VARCHAR, pclass || ',' || survived, pclass || ',' || sex]) AS facet
    FROM passengers_train
), ages AS (
    SELECT * FROM facets WHERE isfinite(x) AND facet IS NOT NULL
), ranges AS (
    SELECT breakdown, facet, count(*) AS total, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM ages GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(20))::INT AS bin FROM ranges
)
SELECT r.breakdown, r.facet, bin, lo + bin * (hi - lo) / 20 AS edge_low,
    lo + (bin + 1) * (hi - lo) / 20 AS edge_high, count(x) AS n
FROM bins r LEFT JOIN ages v
    ON v.breakdown = r.breakdown AND v.facet = r.facet
        AND bin = least(floor(20 * (x - lo) / (hi - lo)), 19)
GROUP BY r.breakdown, r.facet, bin, lo, hi, total
