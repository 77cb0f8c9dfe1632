WITH judged_races AS (
    SELECT 'races' AS table_name, race_id AS row_id,
           CASE WHEN season_id NOT IN (SELECT season_id FROM seasons) THEN 'seasons'
                WHEN track_id NOT IN (SELECT track_id FROM tracks) THEN 'tracks'
           END AS missing_parent
    FROM races
),
judged_results AS (
    SELECT 'race_results', race_results_id,
           CASE WHEN driver_id NOT IN (SELECT driver_id FROM drivers) THEN 'drivers'
                WHEN team_id NOT IN (SELECT team_id FROM teams) THEN 'teams'
                WHEN race_id NOT IN (SELECT row_id FROM judged_races WHERE missing_parent IS NULL)
                    THEN 'races'
           END AS missing_parent
    FROM race_results
)
SELECT * FROM judged_races WHERE missing_parent IS NOT NULL
UNION ALL
SELECT * FROM judged_results WHERE missing_parent IS NOT NULL
