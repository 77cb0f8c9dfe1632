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
)
SELECT team_id, team_name, first(choice ORDER BY n DESC, choice) AS proposed_constructor_id,
       coalesce(max(n), 0) AS votes, coalesce(sum(n), 0)::BIGINT AS total_votes
FROM teams LEFT JOIN ballots USING (team_id)
WHERE constructor_id IS NULL
GROUP BY team_id, team_name
