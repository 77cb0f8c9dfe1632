WITH typed AS (
    SELECT lower(rtrim(driver_full_name, ' ')) AS name, min(driver_full_name) AS spelling
    FROM race_sheets
    WHERE length(driver_full_name) <= 50 AND name != ''
    GROUP BY name
)
SELECT *, false AS is_new FROM drivers
UNION ALL
SELECT (SELECT coalesce(max(driver_id), 0) FROM drivers) + row_number() OVER (ORDER BY spelling),
       spelling, NULL, NULL, NULL, NULL, true
FROM typed ANTI JOIN drivers ON name = lower(rtrim(driver_full_name, ' '))
