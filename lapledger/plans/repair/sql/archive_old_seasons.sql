WITH RECURSIVE lines AS (
    SELECT season_id, team_id, manufac_name, lower(rtrim(manufac_name, ' ')) AS maker
    FROM engine_supplies s
    JOIN seasons USING (calendar_year)
    JOIN teams t ON lower(rtrim(s.team_name, ' ')) = lower(rtrim(t.team_name, ' '))
    WHERE length(manufac_name) <= 50 AND maker NOT IN ('', 'null')
    QUALIFY count(*) OVER (PARTITION BY supply_id) = 1
),
makers AS (
    SELECT maker, coalesce(min(standing), min(manufac_name)) AS name
    FROM lines
    FULL JOIN (
        SELECT standing, lower(standing) AS maker
        FROM unnest(['Avrel', 'Brontik', 'Calduro', 'Dremmo']) AS listed (standing)
    ) USING (maker)
    GROUP BY maker
),
supplies AS (SELECT DISTINCT season_id, team_id, name FROM lines JOIN makers USING (maker)),
season AS (SELECT season_id, calendar_year < 2019 AS old FROM seasons),
supply AS (FROM supplies JOIN season USING (season_id)),
race AS (SELECT races.*, coalesce(old, false) AS old FROM races LEFT JOIN season USING (season_id)),
result AS (
    SELECT r.*, coalesce(old, false) AS old FROM race_results r LEFT JOIN race USING (race_id)
),
shared (table_name, row_key, next_key) AS (
    SELECT 'drivers', driver_id::VARCHAR, duplicate_of::VARCHAR FROM drivers
    UNION ALL SELECT 'teams', team_id, NULL FROM teams
    UNION ALL SELECT 'tracks', track_id, NULL FROM tracks
    UNION ALL SELECT 'engine_manufacturers', name, NULL FROM makers
),
pointed_at (table_name, row_key, old) AS (
    SELECT 'drivers', driver_id::VARCHAR, old FROM result
    UNION SELECT 'teams', team_id, old FROM result
    UNION SELECT 'teams', team_id, old FROM supply
    UNION SELECT 'tracks', track_id, old FROM race
    UNION SELECT 'engine_manufacturers', name, old FROM supply
),
archived (table_name, row_key) AS (
    SELECT table_name, row_key FROM pointed_at WHERE old
    UNION SELECT table_name, next_key FROM shared JOIN archived USING (table_name, row_key)
),
staying AS (
    SELECT table_name, row_key FROM pointed_at WHERE NOT old
    UNION SELECT table_name, row_key FROM shared ANTI JOIN archived USING (table_name, row_key)
),
active (table_name, row_key) AS (
    FROM staying
    UNION SELECT table_name, next_key FROM shared JOIN active USING (table_name, row_key)
),
placed (table_name, row_key, old) AS (
    SELECT table_name, row_key, true FROM shared SEMI JOIN archived USING (table_name, row_key)
    UNION SELECT table_name, row_key, false FROM shared SEMI JOIN active USING (table_name, row_key)
    UNION SELECT 'seasons', season_id, old FROM season
    UNION SELECT 'races', race_id, old FROM race
    UNION SELECT 'race_results', race_results_id, old FROM result
    UNION SELECT 'team_engine_by_season', concat_ws('/', season_id, team_id, name), old FROM supply
)
SELECT table_name, row_key,
       CASE WHEN count(*) = 2 THEN 'both' WHEN bool_or(old) THEN 'archive' ELSE 'active' END
           AS location
FROM placed GROUP BY table_name, row_key
