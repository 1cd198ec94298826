WITH cells AS (
    SELECT 'terms,loan_status' AS breakdown, terms::VARCHAR AS category, loan_status AS hue FROM loans
    UNION ALL SELECT 'principal,loan_status', principal::VARCHAR, loan_status FROM loans
    UNION ALL SELECT 'effective_date,loan_status', effective_date, loan_status FROM loans
    UNION ALL SELECT 'education,loan_status', education, loan_status FROM loans
    UNION ALL SELECT 'gender,education', gender, education FROM loans
), counts AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT breakdown, category, hue, coalesce(n, 0) AS n
FROM (SELECT DISTINCT breakdown, category FROM counts WHERE category IS NOT NULL)
JOIN (SELECT DISTINCT breakdown, hue FROM counts WHERE hue IS NOT NULL) USING (breakdown)
LEFT JOIN counts USING (breakdown, category, hue)
