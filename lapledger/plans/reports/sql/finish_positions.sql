SELECT race_id, finish_position, driver_full_name
FROM race_results JOIN drivers USING (driver_id)
ORDER BY race_id
