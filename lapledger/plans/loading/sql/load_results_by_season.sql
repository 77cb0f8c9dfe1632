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
merged AS (
    SELECT race_id, finish_position, completed_laps, 'kept' AS action
    FROM race_results ANTI JOIN unambiguous USING (driver_id, race_id)
    UNION ALL
    SELECT race_id, u.finish_position, laps, 'updated'
    FROM race_results JOIN unambiguous u USING (driver_id, race_id)
    UNION ALL
    SELECT race_id, finish_position, laps, 'inserted'
    FROM offered ANTI JOIN race_results USING (driver_id, race_id)
),
newest AS (
    SELECT race_id FROM merged JOIN races USING (race_id) WHERE action != 'kept'
    ORDER BY race_day DESC NULLS LAST, race_id DESC LIMIT 1
),
states AS (
    SELECT 1 AS load_number, * FROM merged ANTI JOIN newest USING (race_id)
    UNION ALL
    SELECT 1, race_id, finish_position, completed_laps, 'kept'
    FROM race_results SEMI JOIN newest USING (race_id)
    UNION ALL
    SELECT 2, * REPLACE (if(race_id IN (FROM newest), action, 'kept') AS action) FROM merged
)
SELECT load_number, season_id, count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'inserted') AS inserted, count(*) AS stored_rows,
       count(finish_position) AS classified, coalesce(sum(completed_laps), 0)::BIGINT AS total_laps
FROM states LEFT JOIN races USING (race_id)
GROUP BY load_number, season_id
