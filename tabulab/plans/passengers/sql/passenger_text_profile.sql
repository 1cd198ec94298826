WITH counts AS (
    SELECT column_name, text, count(text) AS copies FROM passengers_train
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (full_name, sex, ticket, cabin, embarked))
    GROUP BY ALL
)
SELECT column_name, sum(copies)::BIGINT AS n, count(text) AS distinct_values,
    first(text ORDER BY copies DESC, text) AS top_value, nullif(max(copies), 0) AS top_count
FROM counts GROUP BY ALL
