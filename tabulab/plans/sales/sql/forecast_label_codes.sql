SELECT field, raw_id, rank() OVER (PARTITION BY field ORDER BY raw_id) - 1 AS code
FROM (
    SELECT 'shop_id' AS field, shop_id AS raw_id FROM forecast_pairs
    UNION SELECT 'item_id', item_id FROM forecast_pairs
)
