WITH judged AS (
    SELECT *, count(constructor_id) OVER (PARTITION BY constructor_id) = 1 AS alone FROM teams
),
rekeyed AS (
    SELECT team_id, team_name,
           if(alone, constructor_id,
              coalesce(max(constructor_id) OVER (), 0)
                  + row_number() OVER (PARTITION BY alone ORDER BY team_id)) AS new_id
    FROM judged
)
SELECT race_results_id, team_id AS old_team_id, new_id AS team_id, team_name
FROM race_results LEFT JOIN rekeyed USING (team_id)
