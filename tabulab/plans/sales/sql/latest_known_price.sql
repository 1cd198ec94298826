WITH panel AS (
    SELECT shop_id, item_id, date_block_num,
        coalesce(sum(item_cnt_day) FILTER (isfinite(item_cnt_day)), 0) AS units,
        avg(item_price) FILTER (isfinite(item_price) AND item_price > 0) AS price
    FROM daily_sales GROUP BY ALL
), probes AS (
    SELECT *, unnest([6, 18, 30, 34]) AS probe_block FROM forecast_pairs
)
SELECT pair_id, probe_block, q.shop_id, q.item_id, date_block_num AS nearest_block, price
FROM probes q LEFT JOIN panel p
    ON p.shop_id = q.shop_id AND p.item_id = q.item_id AND price IS NOT NULL
    AND date_block_num <= probe_block
QUALIFY row_number() OVER (
    PARTITION BY pair_id, probe_block ORDER BY abs(date_block_num - probe_block), date_block_num
) = 1
