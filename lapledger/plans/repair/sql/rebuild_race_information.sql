WITH renamed AS (
    SELECT race_id AS old_race_id, temp_race_id AS race_id, season_id, temp_circuit_id AS track_id,
           race_day, race_start_time, temp_race_id IS NULL OR temp_circuit_id IS NULL AS incomplete
    FROM races LEFT JOIN tracks USING (track_id)
)
SELECT * EXCLUDE (incomplete),
       CASE WHEN incomplete THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY race_id, incomplete) > 1 THEN 'repeated_key'
            ELSE 'loaded' END AS status
FROM renamed
