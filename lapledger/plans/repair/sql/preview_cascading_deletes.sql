WITH lines AS (
    SELECT season_id, team_id, lower(rtrim(manufac_name, ' ')) AS maker
    FROM engine_supplies s
    JOIN seasons USING (calendar_year)
    JOIN teams t ON lower(rtrim(s.team_name, ' ')) = lower(rtrim(t.team_name, ' '))
    WHERE length(manufac_name) <= 50 AND maker NOT IN ('', 'null')
    QUALIFY count(*) OVER (PARTITION BY supply_id) = 1
),
supplies AS (SELECT DISTINCT * FROM lines),
raced AS (FROM race_results JOIN races USING (race_id)),
taken (table_name, row_id, dependent) AS (
    SELECT 'seasons', season_id, 'races' FROM races JOIN seasons USING (season_id)
    UNION ALL SELECT 'seasons', season_id, 'race_results' FROM raced JOIN seasons USING (season_id)
    UNION ALL SELECT 'seasons', season_id, 'team_engine_by_season' FROM supplies
    UNION ALL SELECT 'tracks', track_id, 'races' FROM races JOIN tracks USING (track_id)
    UNION ALL SELECT 'tracks', track_id, 'race_results' FROM raced JOIN tracks USING (track_id)
    UNION ALL SELECT 'races', race_id, 'race_results' FROM raced
    UNION ALL SELECT 'teams', team_id, 'race_results' FROM race_results JOIN teams USING (team_id)
    UNION ALL SELECT 'teams', team_id, 'team_engine_by_season' FROM supplies
    UNION ALL
    SELECT 'drivers', driver_id, 'race_results' FROM race_results JOIN drivers USING (driver_id)
)
SELECT table_name, row_id, dependent, count(*) AS row_count FROM taken GROUP BY ALL
