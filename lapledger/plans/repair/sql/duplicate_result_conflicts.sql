WITH cells AS (
    SELECT * FROM race_results UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        quali_position, start_position, finish_position, classified_finish_position,
        completed_laps, race_ms, fastest_lap_number
    ))
)
SELECT max(race_results_id) AS survivor_id, column_name, count(*) AS group_size,
       min(cell) AS lowest, max(cell) AS highest,
       arg_max_null(cell, race_results_id) AS survivor_value
FROM cells
GROUP BY driver_id, team_id, race_id, car_number, column_name
HAVING count(DISTINCT cell) > 1
