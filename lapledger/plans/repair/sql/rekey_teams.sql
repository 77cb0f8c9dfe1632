WITH judged AS (
    SELECT *, row_number() OVER (ORDER BY team_id) AS n,
           EXISTS (
               SELECT * FROM src_constructors c
               WHERE c.constructor_id = t.constructor_id
                 AND lower(rtrim(constructor_name, ' ')) = lower(rtrim(team_name, ' '))
           ) AS confirmed
    FROM teams t
)
SELECT team_id AS old_team_id, if(confirmed, n, NULL) AS team_id, team_name, nationality,
       if(confirmed, constructor_id, NULL) AS constructor_id
FROM judged
