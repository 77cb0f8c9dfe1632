WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
)
SELECT team_id, team_name, sum(award)::BIGINT AS total
FROM race_results JOIN scale USING (finish_position) JOIN teams USING (team_id)
GROUP BY team_id, team_name
