WITH RECURSIVE ending (driver_id, survivor_id) AS (
    SELECT driver_id, driver_id FROM drivers WHERE duplicate_of IS NULL
    UNION ALL
    SELECT d.driver_id, survivor_id FROM drivers d JOIN ending e ON duplicate_of = e.driver_id
),
people AS (SELECT * FROM ending QUALIFY count(*) OVER (PARTITION BY survivor_id) > 1)
SELECT survivor_id, race_id, team_id, car_number, race_results_id, driver_id, quali_position,
       start_position, finish_position,
       count(*) OVER (PARTITION BY survivor_id, race_id, team_id, car_number) AS held_times
FROM race_results JOIN people USING (driver_id)
ORDER BY survivor_id, race_id DESC
