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
ranked AS (
    SELECT name, row_number() OVER (ORDER BY count(team_id) DESC, name) AS place,
           trim(regexp_replace(strip_accents(lower(name)), ' +', ' ', 'g'), ' ') AS folded
    FROM makers LEFT JOIN supplies USING (name) GROUP BY name
),
-- Names are at most one edit apart if they agree before and after some gap of at most one letter.
gaps AS (
    SELECT name, place, list_sort(string_split(folded, ' ')) AS words,
           flatten([[(folded[:i], folded[i + 1:]), (folded[:i], folded[i + 2:])]
                    FOR i IN range(length(folded) + 1)]) AS around
    FROM ranked WHERE folded != ''
),
pointers AS (
    SELECT a.name, arg_min(b.name, b.place) AS better
    FROM gaps a
    JOIN gaps b ON b.place < a.place AND (a.words = b.words OR list_has_any(a.around, b.around))
    GROUP BY a.name
),
endings (name, survivor_name) AS (
    SELECT name, name FROM makers ANTI JOIN pointers USING (name)
    UNION ALL SELECT p.name, survivor_name FROM pointers p JOIN endings e ON better = e.name
),
totals AS (
    SELECT name, repaired, count(DISTINCT (season_id, team_id)) AS n,
           sum(if(finish_position BETWEEN 1 AND 10,
                  [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish_position], 0))::BIGINT AS points
    FROM (
        SELECT *, false AS repaired FROM supplies
        UNION SELECT season_id, team_id, survivor_name, true FROM supplies JOIN endings USING (name)
    )
    LEFT JOIN (FROM race_results JOIN races USING (race_id)) USING (season_id, team_id)
    GROUP BY name, repaired
)
SELECT e.name AS manufac_name, survivor_name, coalesce(b.n, 0) AS supplies_before,
       coalesce(a.n, 0) AS supplies_after, coalesce(b.points, 0) AS points_before,
       coalesce(a.points, 0) AS points_after
FROM endings e
LEFT JOIN totals b ON b.name = e.name AND NOT b.repaired
LEFT JOIN totals a ON a.name = e.name AND a.repaired
