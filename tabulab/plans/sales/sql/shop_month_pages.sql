SELECT shop_id, date_block_num,
    least(greatest(floor(
        shop_id / (SELECT greatest(ceil(max(shop_id) / 10), 1) FROM daily_sales)
    ), 0), 9)::INT AS page,
    coalesce(sum(item_cnt_day) FILTER (isfinite(item_cnt_day)), 0) AS units
FROM daily_sales GROUP BY shop_id, date_block_num
