WITH lines AS (
    SELECT calendar_year, season_id, team_id, manufac_name, lower(rtrim(manufac_name, ' ')) AS maker
    FROM engine_supplies s
    JOIN seasons USING (calendar_year)
    JOIN teams t ON lower(rtrim(s.team_name, ' ')) = lower(rtrim(t.team_name, ' '))
    WHERE length(manufac_name) <= 50 AND maker NOT IN ('', 'null')
    QUALIFY count(*) OVER (PARTITION BY supply_id) = 1
),
makers AS (
    SELECT maker, coalesce(min(standing), min(manufac_name)) AS manufac_name
    FROM lines
    LEFT JOIN (SELECT unnest(['Avrel', 'Brontik', 'Calduro', 'Dremmo']) AS standing)
        ON maker = lower(standing)
    GROUP BY maker
)
SELECT calendar_year, manufac_name, count(DISTINCT team_id) AS team_count,
       count(race_results_id) AS starts, count(*) FILTER (finish_position = 1) AS wins,
       sum(if(finish_position BETWEEN 1 AND 10,
              [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish_position], 0))::BIGINT AS points
FROM (SELECT DISTINCT calendar_year, season_id, team_id, maker FROM lines)
JOIN makers USING (maker)
LEFT JOIN (FROM race_results JOIN races USING (race_id)) USING (season_id, team_id)
GROUP BY calendar_year, manufac_name
