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
)
SELECT loan_id,
    if(loan_status = 'PAIDOFF' AND days_to_pay > 30, 'COLLECTION_PAIDOFF', loan_status)
        AS corrected_status,
    CASE WHEN corrected_status = 'PAIDOFF' THEN 1
        WHEN corrected_status IN ('COLLECTION', 'COLLECTION_PAIDOFF') THEN 2 END AS target,
    principal, terms, age,
    if(education = 'Bachelor', 1, 0) AS is_bachelor, if(education = 'School', 1, 0) AS is_school,
    if(education = 'college', 1, 0) AS is_college, if(gender = 'male', 1, 0) AS is_male
FROM dated
