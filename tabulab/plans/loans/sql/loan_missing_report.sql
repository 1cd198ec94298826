WITH cleaned AS (
    SELECT * REPLACE (nullif(past_due_days, 'nan') AS past_due_days) FROM loans
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT column_name, total - n AS missing, 100 * (total - n) / total AS missing_percent
FROM (SELECT *, (SELECT count(*) FROM loans) AS total FROM filled) WHERE n < total
