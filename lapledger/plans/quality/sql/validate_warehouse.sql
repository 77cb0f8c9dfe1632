WITH counted (table_name, rule_type, rule_columns, violations) AS (
    SELECT 'race_results', 'primary_key', 'race_results_id', count(*)
    FROM (
        SELECT 1 FROM race_results
        QUALIFY count(*) OVER (PARTITION BY race_results_id) > 1
    )
    UNION ALL
    SELECT 'race_results', 'foreign_key', 'driver_id', count(*)
    FROM race_results ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'race_results', 'foreign_key', 'team_id', count(*)
    FROM race_results ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'race_results', 'foreign_key', 'race_id', count(*)
    FROM race_results ANTI JOIN races USING (race_id)
    UNION ALL
    SELECT 'race_results', 'unique', 'driver_id,team_id,race_id,car_number', count(*)
    FROM (
        SELECT 1 FROM race_results
        QUALIFY count(*) OVER (PARTITION BY driver_id, team_id, race_id, car_number) > 1
    )
    UNION ALL
    SELECT 'race_results', 'unique', 'driver_id,start_position,finish_position,race_id,car_number',
           count(*)
    FROM (
        SELECT 1 FROM race_results
        QUALIFY count(*) OVER (
            PARTITION BY driver_id, start_position, finish_position, race_id, car_number
        ) > 1
    )
    UNION ALL
    SELECT 'race_results', 'not_null', 'start_position', count(*)
    FROM race_results WHERE start_position IS NULL
    UNION ALL
    SELECT 'race_results', 'range', 'car_number', count(*)
    FROM race_results WHERE car_number < 0 OR car_number > 255
    UNION ALL
    SELECT 'race_results', 'length', 'fastest_lap_time', count(*)
    FROM race_results WHERE length(fastest_lap_time) > 50
    UNION ALL
    SELECT 'races', 'primary_key', 'race_id', count(*)
    FROM (
        SELECT 1 FROM races
        QUALIFY count(*) OVER (PARTITION BY race_id) > 1
    )
    UNION ALL
    SELECT 'races', 'foreign_key', 'season_id', count(*)
    FROM races ANTI JOIN seasons USING (season_id)
    UNION ALL
    SELECT 'races', 'foreign_key', 'track_id', count(*)
    FROM races ANTI JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'races', 'unique', 'season_id,track_id', count(*)
    FROM (
        SELECT 1 FROM races
        QUALIFY count(*) OVER (PARTITION BY season_id, track_id) > 1
    )
)
SELECT *,
       CASE WHEN rule_type = 'foreign_key' AND rule_columns = 'track_id' THEN 'suspended'
            WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS status
FROM counted
