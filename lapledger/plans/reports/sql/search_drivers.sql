SELECT driver_id, driver_full_name, driver_number,
       (SELECT count(*) FROM race_results r WHERE r.driver_id = d.driver_id) AS result_count
FROM (SELECT *, lower(rtrim(driver_full_name, ' ')) AS name FROM drivers) d
WHERE starts_with(name, 'kr') OR ends_with(name, 'aith') OR contains(name, 'svo')
   OR (driver_number IN ('3', '10', '12', '31') AND duplicate_of IS NULL)
