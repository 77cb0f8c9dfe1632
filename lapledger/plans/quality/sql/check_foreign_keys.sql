WITH orphans (child_table, child_column, key_value) AS (
    SELECT 'race_results', 'driver_id', driver_id FROM race_results
    WHERE driver_id NOT IN (SELECT driver_id FROM drivers)
    UNION ALL
    SELECT 'race_results', 'team_id', team_id FROM race_results
    WHERE team_id NOT IN (SELECT team_id FROM teams)
    UNION ALL
    SELECT 'race_results', 'race_id', race_id FROM race_results
    WHERE race_id NOT IN (SELECT race_id FROM races)
    UNION ALL
    SELECT 'races', 'season_id', season_id FROM races
    WHERE season_id NOT IN (SELECT season_id FROM seasons)
    UNION ALL
    SELECT 'races', 'track_id', track_id FROM races
    WHERE track_id NOT IN (SELECT track_id FROM tracks)
    UNION ALL
    SELECT 'drivers', 'duplicate_of', duplicate_of FROM drivers
    WHERE duplicate_of NOT IN (SELECT driver_id FROM drivers)
    UNION ALL
    SELECT 'src_results', 'src_driver_id', src_driver_id FROM src_results
    WHERE src_driver_id NOT IN (SELECT src_driver_id FROM src_drivers)
    UNION ALL
    SELECT 'src_results', 'constructor_id', constructor_id FROM src_results
    WHERE constructor_id NOT IN (SELECT constructor_id FROM src_constructors)
    UNION ALL
    SELECT 'src_results', 'src_race_id', src_race_id FROM src_results
    WHERE src_race_id NOT IN (SELECT src_race_id FROM src_races)
    UNION ALL
    SELECT 'src_races', 'circuit_id', circuit_id FROM src_races
    WHERE circuit_id NOT IN (SELECT circuit_id FROM src_circuits)
)
SELECT *, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
