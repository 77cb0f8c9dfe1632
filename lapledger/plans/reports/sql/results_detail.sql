SELECT driver_full_name, quali_position, start_position, finish_position, car_number,
       classified_finish_position, team_name, calendar_year, race_id, country_location
FROM race_results
JOIN drivers USING (driver_id)
JOIN teams USING (team_id)
JOIN races USING (race_id)
JOIN seasons USING (season_id)
JOIN tracks USING (track_id)
ORDER BY calendar_year, race_id DESC
