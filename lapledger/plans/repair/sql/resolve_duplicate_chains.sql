WITH RECURSIVE ending (driver_id, survivor_id, hops) AS (
    SELECT driver_id, if(duplicate_of IS NULL, driver_id, NULL), if(duplicate_of IS NULL, 0, NULL)
    FROM drivers
    WHERE duplicate_of IS NULL OR duplicate_of NOT IN (SELECT driver_id FROM drivers)
    UNION ALL
    SELECT d.driver_id, survivor_id, hops + 1
    FROM drivers d JOIN ending e ON duplicate_of = e.driver_id
)
SELECT d.driver_id, survivor_id, hops,
       CASE WHEN e.driver_id IS NULL THEN 'loop' WHEN hops IS NULL THEN 'dangling'
            WHEN hops = 0 THEN 'survivor' ELSE 'merged' END AS status
FROM drivers d LEFT JOIN ending e ON d.driver_id = e.driver_id
