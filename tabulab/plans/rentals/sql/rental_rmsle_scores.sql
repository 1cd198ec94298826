WITH guesses AS (
    SELECT station_id, total_count, unnest(['casual', 'registered']) AS predictor,
        unnest([casual, registered]) AS guess
    FROM rentals_train
)
SELECT station_id, predictor, count(*) AS n,
    sqrt(avg((ln(1 + greatest(total_count, 0)) - ln(1 + greatest(guess, 0))) ** 2)) AS rmsle
FROM guesses GROUP BY ALL
