WITH keys AS (
    SELECT 'players' AS table_name, userid IS NOT NULL AS complete, count(*) AS copies
    FROM players GROUP BY userid
    UNION ALL
    SELECT 'promo_weeks', location_id IS NOT NULL AND week_no IS NOT NULL, count(*)
    FROM promo_weeks GROUP BY location_id, week_no
    UNION ALL
    SELECT 'daily_sales', sale_date IS NOT NULL AND shop_id + item_id IS NOT NULL, count(*)
    FROM daily_sales GROUP BY sale_date, shop_id, item_id
    UNION ALL
    SELECT 'rentals_train', station_id IS NOT NULL AND date_time IS NOT NULL, count(*)
    FROM rentals_train GROUP BY station_id, date_time
    UNION ALL
    SELECT 'loans', loan_id IS NOT NULL, count(*) FROM loans GROUP BY loan_id
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (complete) AS distinct_keys,
    count(*) FILTER (complete AND copies > 1) AS repeated_keys,
    distinct_keys = row_count AS is_unique
FROM keys GROUP BY ALL
