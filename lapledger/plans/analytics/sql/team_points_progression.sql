WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
)
SELECT team_id, race_id, season_id, race_day, coalesce(sum(award), 0)::BIGINT AS race_points,
       sum(race_points) OVER (PARTITION BY team_id, season_id ORDER BY race_day, race_id)::BIGINT
           AS season_points,
       sum(race_points) OVER (PARTITION BY team_id ORDER BY race_day, race_id)::BIGINT
           AS all_time_points
FROM race_results JOIN races USING (race_id) LEFT JOIN scale USING (finish_position)
WHERE race_day IS NOT NULL
GROUP BY team_id, race_id, season_id, race_day
