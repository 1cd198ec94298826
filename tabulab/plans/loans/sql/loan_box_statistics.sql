WITH measures AS (
    SELECT measure, loan_status, x FROM (UNPIVOT loans ON principal, age INTO NAME measure VALUE x)
), boxes AS (
    SELECT measure, loan_status, count(*) AS n, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM measures GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measures JOIN boxes USING (measure, loan_status)
)
SELECT measure, loan_status, n, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
