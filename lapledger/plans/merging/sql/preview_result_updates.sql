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
),
unambiguous AS (SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY driver_id, race_id) = 1)
SELECT race_results_id, result_id, column_name, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'erased'
            ELSE 'replaced' END AS change
FROM race_results r
JOIN unambiguous u USING (driver_id, race_id)
JOIN LATERAL (VALUES
    ('finish_position', r.finish_position::VARCHAR, u.finish_position::VARCHAR),
    ('classified_finish_position', r.classified_finish_position::VARCHAR, u.position_order::VARCHAR),
    ('completed_laps', r.completed_laps::VARCHAR, u.laps::VARCHAR),
    ('race_ms', r.race_ms::VARCHAR, u.race_ms::VARCHAR),
    ('fastest_lap_number', r.fastest_lap_number::VARCHAR, u.fastest_lap::VARCHAR),
    ('fastest_lap_time', r.fastest_lap_time::VARCHAR, u.fastest_lap_time::VARCHAR),
    ('fastest_lap_speed',
     replace(replace(r.fastest_lap_speed::VARCHAR, 'inf', 'Infinity'), 'nan', 'NaN'),
     replace(replace(u.fastest_lap_speed::VARCHAR, 'inf', 'Infinity'), 'nan', 'NaN'))
) AS compared (column_name, old_value, new_value) ON old_value IS DISTINCT FROM new_value
