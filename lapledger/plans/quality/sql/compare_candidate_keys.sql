WITH sizes (candidate, n) AS (
    SELECT 'driver_race', count(*) FROM race_results
    GROUP BY driver_id, race_id
    UNION ALL
    SELECT 'team_race', count(*) FROM race_results
    GROUP BY driver_id, race_id, team_id
    UNION ALL
    SELECT 'team_race_car', count(*) FROM race_results
    GROUP BY driver_id, race_id, team_id, car_number
    UNION ALL
    SELECT 'places', count(*) FROM race_results
    GROUP BY quali_position, start_position, finish_position, race_id
    UNION ALL
    SELECT 'start_finish', count(*) FROM race_results
    GROUP BY driver_id, start_position, finish_position, race_id
    UNION ALL
    SELECT 'start_finish_car', count(*) FROM race_results
    GROUP BY driver_id, start_position, finish_position, race_id, car_number
),
candidates (candidate) AS (
    VALUES ('driver_race'), ('team_race'), ('team_race_car'), ('places'), ('start_finish'),
           ('start_finish_car')
)
SELECT candidate, count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
       (coalesce(sum(n), 0) - count(n))::BIGINT AS surplus_rows,
       coalesce(max(n), 0) AS largest_group, repeated_keys = 0 AS holds
FROM candidates LEFT JOIN sizes USING (candidate)
GROUP BY candidate
