WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
),
by_driver AS (
    SELECT calendar_year, team_id, team_name, driver_id, coalesce(sum(award), 0) AS scored
    FROM race_results
    JOIN teams USING (team_id)
    JOIN races USING (race_id)
    JOIN seasons USING (season_id)
    LEFT JOIN scale USING (finish_position)
    GROUP BY ALL
),
by_team AS (
    SELECT calendar_year, team_id, team_name, sum(scored)::BIGINT AS points,
           first(driver_id ORDER BY scored DESC, driver_id) AS top_driver_id
    FROM by_driver GROUP BY ALL
)
SELECT t.calendar_year, t.team_id, t.team_name, t.points,
       rank() OVER (PARTITION BY t.calendar_year ORDER BY t.points DESC) AS standing,
       t.top_driver_id, t.points - earlier.points AS points_change
FROM by_team t
LEFT JOIN by_team earlier
  ON earlier.team_id = t.team_id AND earlier.calendar_year = t.calendar_year - 1
