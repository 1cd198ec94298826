WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '\d\d?\.\d\d?\.\d{4}')
        AND sale_date NOT LIKE '%.0000' THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sale_day
    FROM daily_sales
)
SELECT sale_day, strftime(sale_day, '%m') AS month_text, strftime(sale_day, '%Y') AS year_text,
    date_block_num, shop_id, item_id, item_category_id, item_price, item_cnt_day
FROM dated LEFT JOIN products USING (item_id)
