WITH counts AS (
    SELECT nullif(regexp_extract(full_name, '([A-Za-z]+)\.', 1), '') AS title, sex, count(*) AS n
    FROM passengers_train WHERE title IS NOT NULL AND sex IS NOT NULL GROUP BY ALL
), frame AS (
    SELECT title, unnest((SELECT list(DISTINCT sex) FROM counts)) AS sex FROM counts GROUP BY title
)
SELECT title, sex, coalesce(n, 0) AS n FROM frame LEFT JOIN counts USING (title, sex)
