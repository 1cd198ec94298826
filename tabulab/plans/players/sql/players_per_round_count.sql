WITH trimmed AS (
    SELECT * FROM players WHERE sum_gamerounds < (SELECT max(sum_gamerounds) FROM players)
)
SELECT sum_gamerounds, count(*) AS player_count, sum_gamerounds IN (30, 40) AS at_gate,
    avg(place) AS average_rank
FROM (SELECT *, row_number() OVER (ORDER BY sum_gamerounds) AS place FROM trimmed)
GROUP BY ALL
