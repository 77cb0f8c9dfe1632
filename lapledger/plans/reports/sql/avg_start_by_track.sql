SELECT trunc(avg(start_position))::INT AS avg_start, driver_full_name, track_name
FROM race_results
JOIN drivers USING (driver_id)
JOIN races USING (race_id)
JOIN tracks USING (track_id)
WHERE race_day >= DATE '2019-01-01'
GROUP BY driver_full_name, track_name
