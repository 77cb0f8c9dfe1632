WITH corrections AS (
    SELECT lower(rtrim(noted.driver_full_name, ' ')) AS variant,
           min(chosen.driver_full_name) AS spelling
    FROM drivers noted
    JOIN drivers chosen ON noted.duplicate_of = chosen.driver_id
    WHERE noted.driver_id != chosen.driver_id
    GROUP BY variant
    HAVING count(DISTINCT chosen.driver_full_name) = 1
)
SELECT driver_id, d.driver_full_name AS old_name,
       coalesce(spelling, d.driver_full_name) AS driver_full_name,
       coalesce(spelling != d.driver_full_name, false) AS changed
FROM drivers d LEFT JOIN corrections ON variant = lower(rtrim(d.driver_full_name, ' '))
