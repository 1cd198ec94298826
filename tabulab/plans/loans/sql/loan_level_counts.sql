SELECT column_name, value, count(*) AS n
FROM (
    UNPIVOT (SELECT loan_status, terms::VARCHAR AS terms, education, gender FROM loans)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
GROUP BY ALL
