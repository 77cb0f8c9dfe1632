WITH renamed AS (
    SELECT track_id AS old_track_id, temp_circuit_id AS track_id, track_name AS short_name,
           full_track_name AS track_full_name, city_location AS city, country_location AS country,
           altitude,
           temp_circuit_id IS NULL OR track_name IS NULL OR full_track_name IS NULL
               OR city_location IS NULL OR country_location IS NULL AS incomplete
    FROM tracks
)
SELECT * EXCLUDE (incomplete),
       CASE WHEN incomplete THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY track_id, incomplete) > 1 THEN 'repeated_key'
            ELSE 'loaded' END AS status
FROM renamed
