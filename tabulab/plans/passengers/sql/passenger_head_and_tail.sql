SELECT side, row_number() OVER (PARTITION BY side ORDER BY passenger_id)::INT AS place,
    passenger_id, survived, pclass, full_name, sex
FROM (
    (SELECT 'head' AS side, * FROM passengers_train ORDER BY passenger_id LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM passengers_train ORDER BY passenger_id DESC LIMIT 5)
)
