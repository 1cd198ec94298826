WITH texts AS (
    SELECT loan_id, field, split_part(text, ' ', 1) AS head
    FROM (UNPIVOT loans ON effective_date, due_date, paid_off_time INTO NAME field VALUE text)
), parsed AS (
    SELECT loan_id, field, try_strptime(head, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS day FROM texts
    WHERE regexp_full_match(head, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d') AND head NOT LIKE '%0000%'
), dated AS (
    SELECT *, (paid_day - effective_day)::INT AS days_to_pay
    FROM loans LEFT JOIN (
        SELECT loan_id, max(day) FILTER (field = 'effective_date') AS effective_day,
            max(day) FILTER (field = 'due_date') AS due_day,
            max(day) FILTER (field = 'paid_off_time') AS paid_day
        FROM parsed GROUP BY ALL
    ) USING (loan_id)
), cells AS (
    SELECT 'paid_day' AS breakdown, paid_day::VARCHAR AS category, loan_status AS hue
    FROM dated WHERE loan_status IN ('PAIDOFF', 'COLLECTION_PAIDOFF')
    UNION ALL SELECT 'days_to_pay', days_to_pay::VARCHAR, terms::VARCHAR
    FROM dated WHERE loan_status = 'PAIDOFF'
), counts AS (
    SELECT *, count(*) AS n FROM cells WHERE category IS NOT NULL AND hue IS NOT NULL GROUP BY ALL
)
SELECT breakdown, category, hue, coalesce(n, 0) AS n
FROM (SELECT DISTINCT breakdown, category FROM counts WHERE category IS NOT NULL)
JOIN (SELECT DISTINCT breakdown, hue FROM counts WHERE hue IS NOT NULL) USING (breakdown)
LEFT JOIN counts USING (breakdown, category, hue)
