WITH filled (column_name, source_column, n) AS (
    SELECT 'driver_id', 'src_driver_id', count(src_driver_id) FROM src_results
    UNION ALL SELECT 'team_id', 'constructor_id', count(constructor_id) FROM src_results
    UNION ALL SELECT 'race_id', 'src_race_id', count(src_race_id) FROM src_results
    UNION ALL SELECT 'start_position', 'grid', count(grid) FROM src_results
    UNION ALL SELECT 'finish_position', 'finish_position', count(finish_position) FROM src_results
    UNION ALL SELECT 'car_number', 'car_number', count(car_number) FROM src_results
    UNION ALL SELECT 'quali_position', NULL, 0
)
SELECT column_name, source_column, source_rows, source_rows - n AS null_rows,
       source_rows > n AS must_allow_null
FROM (SELECT *, (SELECT count(*) FROM src_results) AS source_rows FROM filled)
