WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '\d\d?\.\d\d?\.\d{4}')
        AND sale_date NOT LIKE '%.0000' THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sale_day
    FROM daily_sales
)
SELECT item_category_id, date_trunc('month', sale_day)::DATE AS sale_month, count(*) AS n,
    sum(item_cnt_day) AS units, avg(item_cnt_day) AS mean_units
FROM dated JOIN products USING (item_id)
WHERE sale_day IS NOT NULL AND isfinite(item_cnt_day) AND item_category_id IS NOT NULL
GROUP BY ALL
