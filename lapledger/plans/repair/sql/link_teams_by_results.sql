WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
entries AS (
    SELECT DISTINCT team_id, temp_race_id, temp_driver_id
    FROM race_results JOIN races USING (race_id) JOIN drivers USING (driver_id)
),
ballots AS (
    SELECT team_id, constructor_id AS choice, count(*) AS n
    FROM entries JOIN latest ON src_race_id = temp_race_id AND src_driver_id = temp_driver_id
    WHERE constructor_id IS NOT NULL
    GROUP BY ALL
),
majorities AS (SELECT * FROM ballots QUALIFY 2 * n > sum(n) OVER (PARTITION BY team_id)),
judged AS (
    SELECT *,
           CASE WHEN constructor_id IS NOT NULL THEN 'kept'
                WHEN choice IS NULL THEN 'undecided'
                WHEN count(*) OVER (PARTITION BY coalesce(constructor_id, choice)) > 1
                    THEN 'contested'
                ELSE 'linked' END AS action
    FROM teams LEFT JOIN majorities USING (team_id)
)
SELECT team_id, team_name, nationality,
       if(action = 'linked', choice, constructor_id) AS constructor_id, action
FROM judged
