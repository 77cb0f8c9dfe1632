WITH RECURSIVE ending (driver_id, survivor_id) AS (
    SELECT driver_id, driver_id FROM drivers WHERE duplicate_of IS NULL
    UNION ALL
    SELECT d.driver_id, survivor_id FROM drivers d JOIN ending e ON duplicate_of = e.driver_id
),
repointed AS (
    SELECT r.* REPLACE (coalesce(survivor_id, r.driver_id) AS driver_id)
    FROM race_results r LEFT JOIN ending e ON r.driver_id = e.driver_id
)
SELECT race_results_id, driver_id, team_id, race_id,
       coalesce(quali_position, max(quali_position) OVER car) AS quali_position,
       coalesce(start_position, max(start_position) OVER car) AS start_position,
       coalesce(finish_position, max(finish_position) OVER car) AS finish_position,
       car_number,
       coalesce(classified_finish_position, max(classified_finish_position) OVER car)
           AS classified_finish_position,
       coalesce(completed_laps, max(completed_laps) OVER car) AS completed_laps,
       coalesce(race_ms, max(race_ms) OVER car) AS race_ms,
       coalesce(fastest_lap_number, max(fastest_lap_number) OVER car) AS fastest_lap_number,
       coalesce(fastest_lap_time, max(fastest_lap_time) OVER car) AS fastest_lap_time,
       coalesce(fastest_lap_speed, max(fastest_lap_speed) OVER car) AS fastest_lap_speed,
       count(*) OVER car AS rows_merged
FROM repointed
WINDOW car AS (PARTITION BY driver_id, team_id, race_id, car_number)
QUALIFY race_results_id = max(race_results_id) OVER car
