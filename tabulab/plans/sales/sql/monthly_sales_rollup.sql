WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '\d\d?\.\d\d?\.\d{4}')
        AND sale_date NOT LIKE '%.0000' THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sale_day
    FROM daily_sales
), totals AS (
    SELECT shop_id, item_id, date_block_num,
        year(sale_day)::INT AS sale_year, month(sale_day)::INT AS sale_month,
        coalesce(sum(item_price) FILTER (isfinite(item_price)), 0) AS price_sum,
        coalesce(sum(item_cnt_day) FILTER (isfinite(item_cnt_day)), 0) AS units
    FROM dated WHERE sale_day IS NOT NULL GROUP BY ALL
)
SELECT *,
    (price_sum - avg(price_sum) OVER ())
        / coalesce(nullif(stddev_pop(price_sum) OVER (), 0), 1) AS price_scaled,
    (units - avg(units) OVER ()) / coalesce(nullif(stddev_pop(units) OVER (), 0), 1) AS units_scaled
FROM totals
