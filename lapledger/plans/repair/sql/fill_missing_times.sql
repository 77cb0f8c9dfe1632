WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
times AS (
    SELECT race_id, driver_id, car_number, max(race_ms) AS source_ms
    FROM latest
    JOIN drivers ON src_driver_id = temp_driver_id
    JOIN teams USING (constructor_id)
    JOIN races ON src_race_id = temp_race_id
    JOIN seasons USING (season_id)
    JOIN tracks USING (track_id)
    GROUP BY ALL HAVING count(DISTINCT result_id) = 1
)
SELECT r.* REPLACE (coalesce(race_ms, source_ms) AS race_ms),
       r.race_ms IS NULL AND source_ms IS NOT NULL AS time_filled
FROM race_results r
LEFT JOIN times t ON r.race_id = t.race_id AND r.driver_id = t.driver_id
                 AND r.car_number IS NOT DISTINCT FROM t.car_number
