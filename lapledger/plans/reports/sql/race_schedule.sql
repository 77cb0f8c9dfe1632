SELECT calendar_year, race_day, race_start_time, country_location
FROM races JOIN seasons USING (season_id) JOIN tracks USING (track_id)
