WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
sheet AS (
    SELECT DISTINCT result_id, race_id, driver_id, car_number, finish_position, laps, race_ms
    FROM latest
    JOIN drivers ON src_driver_id = temp_driver_id
    JOIN teams USING (constructor_id)
    JOIN races ON src_race_id = temp_race_id
    JOIN seasons USING (season_id)
    JOIN tracks USING (track_id)
),
sources AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, driver_id, car_number) AS n,
           min(laps) FILTER (race_ms IS NOT NULL) OVER (PARTITION BY race_id) AS distance
    FROM sheet
)
SELECT DISTINCT race_results_id, r.race_id, r.driver_id,
       CASE WHEN n IS NULL THEN 'no_source'
            WHEN n > 1 THEN 'ambiguous'
            WHEN s.race_ms IS NOT NULL THEN 'not_loaded'
            WHEN s.finish_position IS NULL THEN 'unclassified'
            WHEN laps < distance THEN 'lapped'
            ELSE 'unexplained' END AS cause,
       if(n = 1, result_id, NULL) AS result_id, if(n = 1, s.race_ms, NULL) AS source_race_ms
FROM race_results r
LEFT JOIN sources s ON r.race_id = s.race_id AND r.driver_id = s.driver_id
                   AND r.car_number IS NOT DISTINCT FROM s.car_number
WHERE r.race_ms IS NULL
