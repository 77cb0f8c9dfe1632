SELECT lower(rtrim(driver_full_name, ' ')) AS name_key, count(*) AS driver_count,
       count(DISTINCT driver_full_name) AS spellings, count(DISTINCT temp_driver_id) AS source_ids
FROM drivers
GROUP BY name_key
