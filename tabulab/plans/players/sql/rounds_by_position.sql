SELECT row_number() OVER (ORDER BY userid, gate_version, sum_gamerounds) - 1 AS row_position,
    userid, gate_version, sum_gamerounds
FROM players QUALIFY gate_version IN ('gate_30', 'gate_40')
