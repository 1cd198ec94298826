SELECT * FROM daily_sales
WHERE shop_id IN (SELECT shop_id FROM forecast_pairs)
    AND item_id IN (SELECT item_id FROM forecast_pairs)
