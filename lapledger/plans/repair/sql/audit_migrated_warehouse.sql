WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
new_tracks AS (
    SELECT temp_circuit_id, track_name AS short_name, country_location AS country
    FROM tracks
    WHERE temp_circuit_id IS NOT NULL AND full_track_name IS NOT NULL
      AND city_location IS NOT NULL AND country_location IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY temp_circuit_id) = 1
),
new_races AS (
    SELECT race_id AS old_race_id, temp_race_id, season_id, temp_circuit_id, race_day,
           race_start_time
    FROM races JOIN tracks USING (track_id)
    WHERE temp_race_id IS NOT NULL AND temp_circuit_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY temp_race_id) = 1
)
SELECT result_id, src_race_id AS race_id, src_driver_id, driver_id, constructor_id, team_id,
       car_number, grid, finish_position, position_order, laps, race_ms, fastest_lap,
       fastest_lap_time, fastest_lap_speed, season_id, calendar_year, race_day, race_start_time,
       short_name, country,
       (SELECT count(*) FROM race_results r
        WHERE r.race_id = old_race_id AND r.driver_id = drivers.driver_id
          AND r.car_number IS NOT DISTINCT FROM latest.car_number) AS stored_rows
FROM latest
JOIN drivers ON src_driver_id = temp_driver_id
JOIN teams USING (constructor_id)
JOIN new_races ON src_race_id = temp_race_id
JOIN seasons USING (season_id)
JOIN new_tracks USING (temp_circuit_id)
ORDER BY race_id, driver_id
