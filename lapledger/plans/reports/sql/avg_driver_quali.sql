SELECT trunc(avg(quali_position))::INT AS avg_quali, count(*) AS driver_starts,
       driver_full_name, driver_id
FROM race_results JOIN drivers USING (driver_id)
GROUP BY driver_id, driver_full_name
