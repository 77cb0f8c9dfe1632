SELECT driver_id, d.driver_full_name AS old_name,
       replace(d.driver_full_name, '  ', ' ') AS driver_full_name,
       contains(d.driver_full_name, '  ') AS changed
FROM drivers d
