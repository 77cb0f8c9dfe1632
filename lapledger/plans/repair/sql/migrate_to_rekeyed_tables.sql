WITH new_tracks AS (
    SELECT temp_circuit_id, track_name AS short_name, country_location AS country
    FROM tracks
    WHERE temp_circuit_id IS NOT NULL AND full_track_name IS NOT NULL
      AND city_location IS NOT NULL AND country_location IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY temp_circuit_id) = 1
),
new_races AS (
    SELECT race_id, temp_race_id, season_id, temp_circuit_id, race_day
    FROM races JOIN tracks USING (track_id)
    WHERE temp_race_id IS NOT NULL AND temp_circuit_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY temp_race_id) = 1
),
winners AS (
    SELECT race_id, driver_full_name, team_name
    FROM race_results LEFT JOIN drivers USING (driver_id) LEFT JOIN teams USING (team_id)
    WHERE finish_position = 1
    QUALIFY race_results_id = max(race_results_id) OVER (PARTITION BY race_id)
)
SELECT temp_race_id AS race_id, temp_circuit_id AS track_id, calendar_year, race_day, short_name,
       country, coalesce(n, 0) AS result_count, driver_full_name AS winner_name,
       team_name AS winner_team
FROM new_races
JOIN seasons USING (season_id)
JOIN new_tracks USING (temp_circuit_id)
LEFT JOIN (SELECT race_id, count(*) AS n FROM race_results GROUP BY race_id) USING (race_id)
LEFT JOIN winners USING (race_id)
