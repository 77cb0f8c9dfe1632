SELECT * FROM race_results WHERE completed_laps IS DISTINCT FROM 0
