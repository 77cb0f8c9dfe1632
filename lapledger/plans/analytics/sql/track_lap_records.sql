WITH best_laps AS (
    SELECT track_id, race_id, track_name, race_day, driver_id, fastest_lap_speed
    FROM race_results JOIN races USING (race_id) JOIN tracks USING (track_id)
    WHERE isfinite(fastest_lap_speed) AND fastest_lap_speed > 0 AND race_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY fastest_lap_speed DESC, driver_id) = 1
),
records AS (
    SELECT * FROM best_laps
    QUALIFY fastest_lap_speed > coalesce(max(fastest_lap_speed) OVER (
        PARTITION BY track_id ORDER BY race_day, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT *, lag(fastest_lap_speed) OVER in_order AS previous_speed,
       (lead(race_day) OVER in_order - race_day)::INT AS days_held
FROM records
WINDOW in_order AS (PARTITION BY track_id ORDER BY race_day, race_id)
