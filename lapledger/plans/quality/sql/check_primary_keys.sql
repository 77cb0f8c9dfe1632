WITH keyed (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'src_circuits', circuit_id, count(*), count(DISTINCT t) FROM src_circuits t GROUP BY 2
    UNION ALL
    SELECT 'src_drivers', src_driver_id, count(*), count(DISTINCT t) FROM src_drivers t GROUP BY 2
    UNION ALL
    SELECT 'src_constructors', constructor_id, count(*), count(DISTINCT t)
    FROM src_constructors t GROUP BY 2
    UNION ALL
    SELECT 'src_races', src_race_id, count(*), count(DISTINCT t) FROM src_races t GROUP BY 2
    UNION ALL
    SELECT 'src_results', result_id, count(*), count(DISTINCT t) FROM src_results t GROUP BY 2
    UNION ALL
    SELECT 'tracks', temp_circuit_id, count(*), count(DISTINCT t) FROM tracks t GROUP BY 2
    UNION ALL
    SELECT 'drivers', temp_driver_id, count(*), count(DISTINCT t) FROM drivers t GROUP BY 2
    UNION ALL
    SELECT 'teams', constructor_id, count(*), count(DISTINCT t) FROM teams t GROUP BY 2
    UNION ALL
    SELECT 'races', temp_race_id, count(*), count(DISTINCT t) FROM races t GROUP BY 2
)
SELECT table_name, key_value, if(key_value IS NULL, 'null', 'repeated') AS problem, row_count,
       distinct_rows
FROM keyed
WHERE key_value IS NULL OR row_count > 1
