WITH years AS (
    SELECT race_year AS calendar_year, count(DISTINCT src_race_id) AS n
    FROM src_races WHERE race_year IS NOT NULL GROUP BY race_year
)
SELECT season_id, calendar_year, coalesce(n, 0) AS source_races, 'kept' AS action
FROM seasons LEFT JOIN years USING (calendar_year)
UNION ALL
SELECT (SELECT coalesce(max(season_id), 0)
        FROM (SELECT season_id FROM seasons UNION SELECT season_id FROM races))
           + row_number() OVER (ORDER BY calendar_year),
       calendar_year, n, 'inserted'
FROM years ANTI JOIN seasons USING (calendar_year)
