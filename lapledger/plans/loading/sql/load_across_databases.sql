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
unambiguous AS (SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY driver_id, race_id) = 1),
results AS (
    SELECT 'before' AS stage, driver_id, team_id, quali_position, finish_position FROM race_results
    UNION ALL
    SELECT 'after', driver_id, r.team_id, quali_position,
           if(result_id IS NULL, r.finish_position, u.finish_position)
    FROM race_results r LEFT JOIN unambiguous u USING (driver_id, race_id)
    UNION ALL
    SELECT 'after', driver_id, team_id, NULL, finish_position
    FROM offered ANTI JOIN race_results USING (driver_id, race_id)
),
scoring AS (
    SELECT *, [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish_position] AS points
    FROM results WHERE finish_position BETWEEN 1 AND 10
)
SELECT stage, 'avg_driver_quali' AS view_name, driver_id, NULL::BIGINT AS team_id,
       driver_full_name AS name, trunc(avg(quali_position))::INT AS avg_quali, count(*) AS total
FROM results JOIN drivers USING (driver_id) GROUP BY ALL
UNION ALL
SELECT stage, 'team_points', NULL, team_id, team_name, NULL, sum(points)::BIGINT
FROM scoring JOIN teams USING (team_id) GROUP BY ALL
UNION ALL
SELECT stage, 'driver_points', driver_id, team_id, driver_full_name, NULL, sum(points)::BIGINT
FROM scoring JOIN drivers USING (driver_id) GROUP BY ALL
