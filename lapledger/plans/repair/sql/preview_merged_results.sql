SELECT driver_id, team_id, race_id, start_position, finish_position, car_number,
       count(*) AS row_count,
       coalesce(max(COLUMNS([
           'quali_position', 'classified_finish_position', 'completed_laps', 'race_ms',
           'fastest_lap_number'
       ])), 0)::INT,
       coalesce(max(fastest_lap_time), '00:00:00') AS fastest_lap_time
FROM race_results
GROUP BY ALL
ORDER BY race_id
