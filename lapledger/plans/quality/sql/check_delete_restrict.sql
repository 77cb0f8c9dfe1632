SELECT driver_id, driver_full_name, count(race_id) AS blocking_results,
       count(DISTINCT race_id) AS blocking_races, count(race_id) = 0 AS can_delete
FROM drivers LEFT JOIN race_results USING (driver_id)
WHERE duplicate_of IS NOT NULL
GROUP BY driver_id, driver_full_name
