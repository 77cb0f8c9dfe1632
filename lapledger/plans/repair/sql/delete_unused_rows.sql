WITH lines AS (
    SELECT season_id, team_id, manufac_name, lower(rtrim(manufac_name, ' ')) AS maker
    FROM engine_supplies s
    JOIN seasons USING (calendar_year)
    JOIN teams t ON lower(rtrim(s.team_name, ' ')) = lower(rtrim(t.team_name, ' '))
    WHERE length(manufac_name) <= 50 AND maker NOT IN ('', 'null')
    QUALIFY count(*) OVER (PARTITION BY supply_id) = 1
),
makers AS (
    SELECT maker, coalesce(min(standing), min(manufac_name)) AS name,
           row_number() OVER (ORDER BY min(standing) NULLS LAST, name) AS engine_man_id
    FROM lines
    FULL JOIN (
        SELECT standing, lower(standing) AS maker
        FROM unnest(['Avrel', 'Brontik', 'Calduro', 'Dremmo']) AS listed (standing)
    ) USING (maker)
    GROUP BY maker
),
supplies AS (SELECT DISTINCT season_id, team_id, name FROM lines JOIN makers USING (maker)),
candidates (table_name, row_id) AS (
    SELECT 'drivers', driver_id FROM drivers
    UNION ALL SELECT 'teams', team_id FROM teams
    UNION ALL SELECT 'tracks', track_id FROM tracks
    UNION ALL SELECT 'engine_manufacturers', engine_man_id FROM makers
),
pointers (table_name, row_id, origin) AS (
    SELECT 'drivers', driver_id, 'race_results.driver_id' FROM race_results
    UNION ALL SELECT 'drivers', duplicate_of, 'drivers.duplicate_of' FROM drivers
    UNION ALL SELECT 'teams', team_id, 'race_results.team_id' FROM race_results
    UNION ALL SELECT 'teams', team_id, 'team_engine_by_season.team_id' FROM supplies
    UNION ALL SELECT 'tracks', track_id, 'races.track_id' FROM races
    UNION ALL SELECT 'engine_manufacturers', engine_man_id, 'team_engine_by_season.engine_man_id'
              FROM supplies JOIN makers USING (name)
)
SELECT table_name, row_id, string_agg(DISTINCT origin, ',' ORDER BY origin) AS used_by,
       count(origin) AS uses, count(origin) = 0 AS deleted
FROM candidates LEFT JOIN pointers USING (table_name, row_id)
GROUP BY table_name, row_id
