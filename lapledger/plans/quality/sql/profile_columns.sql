WITH stacked AS (
    SELECT 'seasons' AS table_name, COLUMNS(*)::VARCHAR FROM seasons
    UNION ALL BY NAME
    SELECT 'tracks' AS table_name, COLUMNS(*)::VARCHAR FROM tracks
    UNION ALL BY NAME
    SELECT 'teams' AS table_name, COLUMNS(*)::VARCHAR FROM teams
    UNION ALL BY NAME
    SELECT 'drivers' AS table_name, COLUMNS(*)::VARCHAR FROM drivers
    UNION ALL BY NAME
    SELECT 'races' AS table_name, COLUMNS(*)::VARCHAR FROM races
    UNION ALL BY NAME
    SELECT 'race_results' AS table_name, COLUMNS(*)::VARCHAR FROM race_results
),
sizes AS (SELECT table_name, count(*) AS n FROM stacked GROUP BY table_name),
cells AS (
    SELECT table_name, column_name, count(*) AS filled, max(length(cell)) AS longest
    FROM (UNPIVOT stacked ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
    GROUP BY table_name, column_name
),
declared AS (
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('seasons', 'tracks', 'teams', 'drivers', 'races', 'race_results')
)
SELECT table_name, column_name, ordinal, data_type,
       if(data_type = 'string', 50, NULL) AS declared_length,
       column_name NOT IN (
           'season_id', 'track_id', 'team_id', 'driver_id', 'race_id', 'race_results_id',
           'calendar_year', 'track_name', 'team_name', 'driver_full_name', 'start_position'
       ) AS is_nullable,
       coalesce(n, 0) AS row_count,
       coalesce(n, 0) - coalesce(filled, 0) AS null_count,
       if(data_type = 'string', longest, NULL)::INT AS max_length
FROM declared LEFT JOIN sizes USING (table_name) LEFT JOIN cells USING (table_name, column_name)
