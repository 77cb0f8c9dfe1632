WITH checked AS (
    SELECT 'src_circuits' AS table_name, circuit_id AS row_id, * EXCLUDE (circuit_id, alt)
    FROM src_circuits
    UNION ALL BY NAME
    SELECT 'src_drivers' AS table_name, src_driver_id AS row_id, * EXCLUDE (src_driver_id)
    FROM src_drivers
    UNION ALL BY NAME
    SELECT 'src_constructors' AS table_name, constructor_id AS row_id, constructor_name, nationality
    FROM src_constructors
    UNION ALL BY NAME
    SELECT 'src_races' AS table_name, src_race_id AS row_id, race_time FROM src_races
    UNION ALL BY NAME
    SELECT 'src_results' AS table_name, result_id AS row_id, fastest_lap_time,
           COLUMNS(['car_number', 'position_order', 'laps', 'fastest_lap'])::VARCHAR
    FROM src_results
),
cells AS (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE bad_value
)
SELECT table_name, row_id, column_name, problem, bad_value, count(*) AS row_count
FROM (
    SELECT *, 'length' AS problem FROM cells WHERE length(bad_value) > 50
    UNION ALL
    SELECT *, 'range' FROM cells
    WHERE column_name IN ('car_number', 'position_order', 'laps', 'fastest_lap')
      AND try_cast(bad_value AS INT) NOT BETWEEN 0 AND 255
    UNION ALL
    SELECT *, 'format' FROM cells
    WHERE column_name = 'race_time'
      AND NOT (regexp_full_match(bad_value, '\d\d:[0-5]\d:[0-5]\d') AND bad_value < '24')
)
GROUP BY ALL
