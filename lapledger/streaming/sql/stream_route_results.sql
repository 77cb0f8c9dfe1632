WITH matched AS (
    SELECT *,
           (SELECT list(driver_id) FROM drivers WHERE temp_driver_id = src_driver_id) AS d,
           (SELECT list(team_id) FROM teams WHERE teams.constructor_id = s.constructor_id) AS t,
           (SELECT list(race_id) FROM races WHERE temp_race_id = src_race_id) AS r
    FROM (SELECT DISTINCT * FROM src_results) s
)
SELECT result_id, published_at,
       if(len(d) = 1, d[1], NULL) AS driver_id,
       if(len(t) = 1, t[1], NULL) AS team_id,
       if(len(r) = 1, r[1], NULL) AS race_id,
       CASE WHEN d IS NULL OR t IS NULL OR r IS NULL THEN 'unmapped'
            WHEN len(d) + len(t) + len(r) > 3 THEN 'ambiguous'
            WHEN grid IS NULL OR length(fastest_lap_time) > 50
                OR least(car_number, position_order, laps, fastest_lap) < 0
                OR greatest(car_number, position_order, laps, fastest_lap) > 255 THEN 'unfit'
            ELSE 'accepted' END AS route
FROM matched
