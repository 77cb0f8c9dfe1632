WITH flags AS (
    SELECT 'src_circuits' AS table_name, circuit_id AS row_id,
           COLUMNS(['circuit_ref', 'circuit_name', 'city', 'country']) IS NULL
    FROM src_circuits
    UNION ALL BY NAME
    SELECT 'src_constructors' AS table_name, constructor_id AS row_id,
           COLUMNS(['constructor_name']) IS NULL
    FROM src_constructors
    UNION ALL BY NAME
    SELECT 'src_races' AS table_name, src_race_id AS row_id,
           COLUMNS(['race_year', 'circuit_id']) IS NULL
    FROM src_races
    UNION ALL BY NAME
    SELECT 'src_results' AS table_name, result_id AS row_id,
           COLUMNS(['src_race_id', 'src_driver_id', 'constructor_id', 'grid']) IS NULL
    FROM src_results
)
SELECT table_name, row_id, column_name, count(*) AS row_count
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE missing)
WHERE missing
GROUP BY ALL
