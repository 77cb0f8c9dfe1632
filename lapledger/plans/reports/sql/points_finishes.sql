SELECT driver_id, driver_full_name, count(*) AS driver_count
FROM race_results JOIN drivers USING (driver_id)
WHERE finish_position BETWEEN 1 AND 10
GROUP BY driver_id, driver_full_name
