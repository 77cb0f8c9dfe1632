SELECT count(*) AS driver_starts, driver_full_name
FROM race_results JOIN drivers USING (driver_id)
GROUP BY driver_full_name
ORDER BY driver_starts DESC
