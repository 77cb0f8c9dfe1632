WITH proposed AS (
    SELECT races.*, coalesce(newest, track_id) AS newest
    FROM races
    LEFT JOIN (
        SELECT track_id, max(track_id) OVER (PARTITION BY temp_circuit_id) AS newest
        FROM tracks WHERE temp_circuit_id IS NOT NULL
    ) USING (track_id)
),
blocked AS (
    SELECT newest FROM proposed a JOIN proposed b USING (season_id, newest)
    WHERE a.track_id != b.track_id AND a.race_day IS DISTINCT FROM b.race_day
),
moved AS (
    SELECT *, max(race_id) OVER (PARTITION BY season_id, new_track, race_day) AS new_race
    FROM (SELECT *, if(newest IN (FROM blocked), track_id, newest) AS new_track FROM proposed)
)
SELECT new_race AS race_id, season_id, new_track AS track_id, race_day,
       count(DISTINCT moved.race_id) AS rows_merged,
       count(DISTINCT (driver_id, team_id, car_number)) FILTER (race_results_id IS NOT NULL)
           AS result_count
FROM moved LEFT JOIN race_results USING (race_id)
GROUP BY new_race, season_id, new_track, race_day
