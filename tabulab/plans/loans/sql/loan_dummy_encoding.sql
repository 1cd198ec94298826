WITH cells AS (
    SELECT loan_id, unnest(['education', 'gender']) AS source_column,
        unnest([education, gender]) AS own, unnest(['Master or Above', 'female']) AS baseline
    FROM loans
), levels AS (
    SELECT DISTINCT source_column, own AS level FROM cells WHERE own != baseline
)
SELECT loan_id, source_column, 'is_' || level AS dummy_name, if(own = level, 1, 0) AS flag
FROM cells JOIN levels USING (source_column)
