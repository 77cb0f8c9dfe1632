WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
)
SELECT driver_id, driver_full_name, sum(award)::BIGINT AS total, team_id
FROM race_results JOIN scale USING (finish_position) JOIN drivers USING (driver_id)
GROUP BY driver_id, driver_full_name, team_id
