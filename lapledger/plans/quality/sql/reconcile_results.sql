WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
offered AS (
    SELECT DISTINCT ON (driver_id, race_id, car_number) latest.*, driver_id, team_id, race_id,
           count(*) OVER (PARTITION BY driver_id, race_id, car_number) AS n
    FROM latest
    JOIN drivers ON src_driver_id = temp_driver_id
    JOIN teams USING (constructor_id)
    JOIN races ON src_race_id = temp_race_id
),
stored AS (
    SELECT DISTINCT ON (driver_id, race_id, car_number) *,
           count(*) OVER (PARTITION BY driver_id, race_id, car_number) AS n
    FROM race_results
),
compared AS (
    SELECT coalesce(s.driver_id, t.driver_id) AS driver_id,
           coalesce(s.race_id, t.race_id) AS race_id,
           coalesce(s.car_number, t.car_number) AS car_number,
           coalesce(s.n, 0) AS source_rows,
           coalesce(t.n, 0) AS target_rows,
           concat_ws(',',
               if(s.team_id IS DISTINCT FROM t.team_id, 'team_id', NULL),
               if(grid IS DISTINCT FROM start_position, 'start_position', NULL),
               if(s.finish_position IS DISTINCT FROM t.finish_position, 'finish_position', NULL),
               if(position_order IS DISTINCT FROM classified_finish_position,
                  'classified_finish_position', NULL),
               if(laps IS DISTINCT FROM completed_laps, 'completed_laps', NULL),
               if(s.race_ms IS DISTINCT FROM t.race_ms, 'race_ms', NULL),
               if(fastest_lap IS DISTINCT FROM fastest_lap_number, 'fastest_lap_number', NULL),
               if(s.fastest_lap_time IS DISTINCT FROM t.fastest_lap_time, 'fastest_lap_time', NULL),
               if(s.fastest_lap_speed IS DISTINCT FROM t.fastest_lap_speed,
                  'fastest_lap_speed', NULL)
           ) AS unequal
    FROM offered s FULL JOIN stored t
      ON s.driver_id = t.driver_id AND s.race_id = t.race_id
     AND s.car_number IS NOT DISTINCT FROM t.car_number
)
SELECT * EXCLUDE (unequal),
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN source_rows + target_rows > 2 THEN 'ambiguous' WHEN unequal != '' THEN 'different'
            ELSE 'equal' END AS status,
       if(status = 'different', unequal, NULL) AS differing
FROM compared
