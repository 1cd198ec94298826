WITH counts AS (
    SELECT loan_status AS s, gender || '_' || education AS g, count(*) AS n FROM loans
    WHERE s IS NOT NULL AND g IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT s, g, coalesce(sum(n), 0)::BIGINT AS n
    FROM (SELECT s, unnest((SELECT list(DISTINCT g) FROM counts)) AS g FROM counts GROUP BY s)
    LEFT JOIN counts USING (s, g) GROUP BY CUBE (s, g)
)
SELECT
    CASE WHEN s IS NULL AND g IS NULL THEN 'grand_total' WHEN g IS NULL THEN 'status_total'
        WHEN s IS NULL THEN 'group_total' ELSE 'cell' END AS kind,
    coalesce(s, 'All') AS loan_status, coalesce(g, 'All') AS borrower_group, n,
    n / max(n) OVER () AS share_of_all,
    if(g IS NULL, NULL, n / max(n) OVER (PARTITION BY s)) AS share_of_status,
    if(s IS NULL, NULL, n / max(n) OVER (PARTITION BY g)) AS share_of_group
FROM totals
