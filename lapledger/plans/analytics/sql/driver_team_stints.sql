WITH entries AS (
    SELECT DISTINCT driver_id, team_id, race_id, race_day
    FROM race_results JOIN races USING (race_id)
    WHERE race_day IS NOT NULL
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY driver_id ORDER BY race_day, race_id, team_id)
               AS overall,
           row_number() OVER (PARTITION BY driver_id, team_id ORDER BY race_day, race_id) AS in_team
    FROM entries
)
SELECT driver_id,
       row_number() OVER (PARTITION BY driver_id ORDER BY min(overall))::INT AS stint_number,
       team_id, min(race_day) AS first_day, max(race_day) AS last_day, count(*) AS race_count
FROM numbered
GROUP BY driver_id, team_id, overall - in_team
