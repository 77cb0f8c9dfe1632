WITH offered AS (
    SELECT DISTINCT *, concat(forename, ' ', surname) AS spelling,
           lower(rtrim(spelling, ' ')) AS name
    FROM src_drivers
    WHERE name != ''
      AND greatest(length(spelling), length(driver_number), length(nationality)) <= 50
),
unambiguous AS (SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY name) = 1),
stored AS (SELECT *, lower(rtrim(driver_full_name, ' ')) AS name FROM drivers)
SELECT * EXCLUDE (name), 'kept' AS action FROM stored ANTI JOIN unambiguous USING (name)
UNION ALL
SELECT driver_id, driver_full_name, src_driver_id, u.driver_number, u.nationality, duplicate_of,
       'updated'
FROM stored JOIN unambiguous u USING (name)
UNION ALL
SELECT (SELECT coalesce(max(driver_id), 0)
        FROM (SELECT driver_id FROM drivers UNION SELECT driver_id FROM race_results
              UNION SELECT duplicate_of FROM drivers))
           + row_number() OVER (ORDER BY src_driver_id),
       spelling, src_driver_id, driver_number, nationality, NULL, 'inserted'
FROM offered ANTI JOIN stored USING (name)
