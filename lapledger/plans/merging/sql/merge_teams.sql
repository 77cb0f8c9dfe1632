WITH offered AS (
    SELECT *, lower(rtrim(constructor_name, ' ')) AS name
    FROM (SELECT DISTINCT * FROM src_constructors)
    WHERE length(constructor_name) <= 50 AND coalesce(length(nationality), 0) <= 50
    QUALIFY count(*) OVER (PARTITION BY name) = 1
),
stored AS (SELECT *, lower(rtrim(team_name, ' ')) AS name FROM teams)
SELECT * EXCLUDE (name), 'kept' AS action FROM stored ANTI JOIN offered USING (name)
UNION ALL
SELECT team_id, team_name, offered.nationality, offered.constructor_id, 'updated'
FROM stored JOIN offered USING (name)
UNION ALL
SELECT (SELECT coalesce(max(team_id), 0)
        FROM (SELECT team_id FROM teams UNION SELECT team_id FROM race_results))
           + row_number() OVER (ORDER BY constructor_id),
       constructor_name, nationality, constructor_id, 'inserted'
FROM offered ANTI JOIN stored USING (name)
