WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
offered AS (
    SELECT latest.*, driver_id, team_id, race_id
    FROM latest
    JOIN drivers ON src_driver_id = temp_driver_id
    JOIN teams USING (constructor_id)
    JOIN races ON src_race_id = temp_race_id
    WHERE grid IS NOT NULL
      AND least(car_number, position_order, laps, fastest_lap, 0) = 0
      AND greatest(car_number, position_order, laps, fastest_lap, 255) = 255
      AND coalesce(length(fastest_lap_time), 0) <= 50
      AND src_race_id = (SELECT max(temp_race_id) FROM races)
),
unambiguous AS (SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY driver_id, race_id) = 1),
season AS (
    FROM race_results
    SEMI JOIN (
        FROM races SEMI JOIN (FROM races SEMI JOIN offered USING (race_id)) USING (season_id)
    ) USING (race_id)
)
SELECT *, 'kept' AS action FROM season ANTI JOIN unambiguous USING (driver_id, race_id)
UNION ALL
SELECT race_results_id, driver_id, r.team_id, race_id, quali_position, start_position,
       u.finish_position, r.car_number, position_order, laps, u.race_ms, fastest_lap,
       u.fastest_lap_time, u.fastest_lap_speed, 'updated'
FROM race_results r JOIN unambiguous u USING (driver_id, race_id)
UNION ALL
SELECT (SELECT coalesce(max(race_results_id), 0) FROM race_results)
           + row_number() OVER (ORDER BY result_id, driver_id, team_id, race_id),
       driver_id, team_id, race_id, NULL, grid, finish_position, car_number, position_order, laps,
       race_ms, fastest_lap, fastest_lap_time, fastest_lap_speed, 'inserted'
FROM offered ANTI JOIN race_results USING (driver_id, race_id)
