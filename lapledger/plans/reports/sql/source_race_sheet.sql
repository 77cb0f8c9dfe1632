WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
)
SELECT result_id, src_race_id, race_id, src_driver_id, driver_id, constructor_id, team_id,
       car_number, grid, finish_position, position_order, laps, race_ms, fastest_lap,
       fastest_lap_time, fastest_lap_speed, season_id, calendar_year, track_name
FROM latest
JOIN drivers ON src_driver_id = temp_driver_id
JOIN teams USING (constructor_id)
JOIN races ON src_race_id = temp_race_id
JOIN seasons USING (season_id)
JOIN tracks USING (track_id)
ORDER BY race_id, driver_id
