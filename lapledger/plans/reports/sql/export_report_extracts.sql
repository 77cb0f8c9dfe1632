SELECT calendar_year,
       count(*) AS line_count,
       count(DISTINCT race_id) AS race_count,
       count(DISTINCT driver_full_name) AS driver_names,
       count(DISTINCT team_name) AS team_names,
       count(*) - count(finish_position) AS unclassified,
       sum(length(driver_full_name) + length(team_name))::BIGINT AS name_chars
FROM race_results
JOIN drivers USING (driver_id)
JOIN teams USING (team_id)
JOIN races USING (race_id)
JOIN seasons USING (season_id)
JOIN tracks USING (track_id)
GROUP BY calendar_year
