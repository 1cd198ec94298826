WITH panel AS (
    SELECT shop_id, item_id, date_block_num,
        coalesce(sum(item_cnt_day) FILTER (isfinite(item_cnt_day)), 0) AS units,
        avg(item_price) FILTER (isfinite(item_price) AND item_price > 0) AS price
    FROM daily_sales GROUP BY ALL
), anchored AS (
    SELECT *, unnest([6, 18, 30]) AS anchor
    FROM (SELECT DISTINCT shop_id, item_id FROM panel SEMI JOIN forecast_pairs USING (shop_id))
), seeded AS (
    SELECT shop_id, item_id, anchor,
        first(price ORDER BY abs(date_block_num - anchor), date_block_num)
            FILTER (price IS NOT NULL) AS seed,
        coalesce(sum(units) FILTER (date_block_num = anchor + 4), 0) AS next_units
    FROM anchored JOIN panel USING (shop_id, item_id) GROUP BY ALL
), grid AS (
    SELECT *, anchor + step AS date_block_num
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM seeded)
), steps AS (
    SELECT shop_id, item_id, anchor, step, date_block_num,
        date_block_num % 12 + 1 AS block_month, 2013 + date_block_num // 12 AS block_year,
        panel.units IS NOT NULL AS observed, coalesce(panel.units, 0) AS units,
        coalesce(last_value(panel.price IGNORE NULLS)
            OVER (PARTITION BY shop_id, item_id, anchor ORDER BY step), seed) AS price,
        if(anchor = 30, NULL, next_units) AS label
    FROM grid LEFT JOIN panel USING (shop_id, item_id, date_block_num)
), shop_codes AS (
    SELECT shop_id, rank() OVER (ORDER BY shop_id) - 1 AS shop_code, count(*) OVER () AS s
    FROM forecast_pairs GROUP BY shop_id
), item_codes AS (
    SELECT item_id, rank() OVER (ORDER BY item_id) - 1 AS item_code, count(*) OVER () AS i
    FROM forecast_pairs GROUP BY item_id
), slots AS (
    SELECT shop_id, item_id, anchor, step,
        unnest([shop_code, s + item_code, s + i + step, s + i + 5, s + i + 6]) AS slot,
        unnest([1, 1, 1,
            (price - (SELECT avg(price) FROM panel))
                / (SELECT coalesce(nullif(stddev_pop(price), 0), 1) FROM panel),
            (units - (SELECT avg(units) FROM panel))
                / (SELECT coalesce(nullif(stddev_pop(units), 0), 1) FROM panel)
        ]) AS slot_value,
        s + i + 7 AS vector_size
    FROM steps JOIN shop_codes USING (shop_id) JOIN item_codes USING (item_id)
)
SELECT * FROM slots WHERE slot_value IS NOT NULL
