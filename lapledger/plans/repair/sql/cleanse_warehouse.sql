WITH RECURSIVE counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY driver_id, season_id) AS in_season,
           count(*) OVER (PARTITION BY driver_id, season_id, team_id) AS with_team,
           count(*) OVER (PARTITION BY driver_id, season_id, car_number) AS with_car,
           count(*) OVER (PARTITION BY driver_id, race_id) = 1
               AND quali_position IS NOT NULL AS judged
    FROM race_results JOIN races USING (race_id)
),
corrected AS (
    SELECT *,
           max(team_id) FILTER (5 * with_team >= 4 * in_season) OVER season AS usual_team,
           max(car_number) FILTER (5 * with_car >= 4 * in_season) OVER season AS usual_car,
           if(judged AND team_id != usual_team, usual_team, team_id) AS team,
           if(judged AND car_number != usual_car, usual_car, car_number) AS car
    FROM counted
    WINDOW season AS (PARTITION BY driver_id, season_id)
),
spellings AS (
    SELECT lower(rtrim(noted.driver_full_name, ' ')) AS variant,
           min(chosen.driver_full_name) AS spelling
    FROM drivers noted JOIN drivers chosen ON noted.duplicate_of = chosen.driver_id
    WHERE noted.driver_id != chosen.driver_id
    GROUP BY variant HAVING count(DISTINCT chosen.driver_full_name) = 1
),
ending (driver_id, survivor_id) AS (
    SELECT driver_id, driver_id FROM drivers WHERE duplicate_of IS NULL
    UNION ALL
    SELECT d.driver_id, survivor_id FROM drivers d JOIN ending e ON duplicate_of = e.driver_id
),
placings (cleansed, driver_id, race_id, finish_position) AS (
    SELECT false, driver_id, race_id, finish_position FROM race_results
    UNION ALL
    SELECT true, coalesce(survivor_id, driver_id) AS person, race_id,
           coalesce(arg_max_null(finish_position, race_results_id), max(finish_position))
    FROM corrected LEFT JOIN ending USING (driver_id)
    GROUP BY person, race_id, team, car
),
standings AS (
    SELECT cleansed, calendar_year, driver_id, count(*) AS starts,
           sum(if(finish_position BETWEEN 1 AND 10,
                  [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish_position], 0))::BIGINT AS points,
           rank() OVER (PARTITION BY cleansed, calendar_year
                        ORDER BY points DESC, count(*) FILTER (finish_position = 1) DESC) AS standing
    FROM placings
    JOIN drivers USING (driver_id) JOIN races USING (race_id) JOIN seasons USING (season_id)
    GROUP BY cleansed, calendar_year, driver_id
)
SELECT calendar_year, driver_id,
       if(survivor_id != driver_id, NULL, coalesce(spelling, driver_full_name)) AS driver_full_name,
       b.starts AS starts_before, b.points AS points_before, b.standing AS standing_before,
       a.starts AS starts_after, a.points AS points_after, a.standing AS standing_after
FROM (FROM standings WHERE NOT cleansed) b
FULL JOIN (FROM standings WHERE cleansed) a USING (calendar_year, driver_id)
JOIN drivers USING (driver_id)
LEFT JOIN ending USING (driver_id)
LEFT JOIN spellings ON variant = lower(rtrim(driver_full_name, ' '))
