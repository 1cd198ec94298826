SELECT * REPLACE (
    nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(age, 'nan') AS age,
    nullif(ticket, '') AS ticket, nullif(fare, 'nan') AS fare, nullif(cabin, '') AS cabin,
    nullif(embarked, '') AS embarked
)
FROM passengers_train
