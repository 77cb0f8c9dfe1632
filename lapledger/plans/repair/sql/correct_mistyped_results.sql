WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY driver_id, season_id) AS in_season,
           count(*) OVER (PARTITION BY driver_id, season_id, team_id) AS with_team,
           count(*) OVER (PARTITION BY driver_id, season_id, car_number) AS with_car,
           count(*) OVER (PARTITION BY driver_id, race_id) = 1
               AND quali_position IS NOT NULL AND season_id IS NOT NULL AS judged
    FROM race_results LEFT JOIN races USING (race_id)
),
usual AS (
    SELECT *,
           max(team_id) FILTER (5 * with_team >= 4 * in_season) OVER season AS usual_team,
           max(car_number) FILTER (5 * with_car >= 4 * in_season) OVER season AS usual_car,
           coalesce(judged AND team_id != usual_team, false) AS team_changed,
           coalesce(judged AND car_number != usual_car, false) AS car_changed
    FROM counted
    WINDOW season AS (PARTITION BY driver_id, season_id)
)
SELECT race_results_id, if(team_changed, usual_team, team_id) AS team_id,
       if(car_changed, usual_car, car_number) AS car_number, team_changed, car_changed
FROM usual
