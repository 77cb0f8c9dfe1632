WITH dated AS (SELECT * FROM race_results JOIN races USING (race_id) WHERE race_day IS NOT NULL),
places AS (
    SELECT driver_id, race_day, min(finish_position) AS place,
           row_number() OVER (PARTITION BY driver_id ORDER BY race_day, race_id) AS n
    FROM dated GROUP BY driver_id, race_id, race_day
),
streaks AS (
    SELECT driver_id, count(*) AS races
    FROM (
        SELECT driver_id, n - row_number() OVER (PARTITION BY driver_id ORDER BY n) AS streak
        FROM places WHERE place BETWEEN 1 AND 10
    )
    GROUP BY driver_id, streak
)
SELECT d.driver_id, driver_full_name, count(n) AS race_count,
       (SELECT count(DISTINCT team_id) FROM dated WHERE driver_id = d.driver_id) AS team_count,
       min(race_day) AS first_day, max(race_day) AS last_day,
       count(*) FILTER (place = 1) AS wins, median(place::DOUBLE) AS median_finish,
       (SELECT coalesce(max(races), 0) FROM streaks WHERE driver_id = d.driver_id)
           AS longest_points_streak
FROM drivers d LEFT JOIN places p ON d.driver_id = p.driver_id
GROUP BY d.driver_id, driver_full_name
