SELECT driver_full_name, driver_id
FROM race_results JOIN drivers USING (driver_id)
WHERE race_id = (SELECT max(race_id) FROM race_results)
