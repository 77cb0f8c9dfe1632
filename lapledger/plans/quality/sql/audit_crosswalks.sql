WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
uses (crosswalk, source_key, local_rows) AS (
    SELECT 'driver', src_driver_id,
           (SELECT count(*) FROM drivers WHERE temp_driver_id = src_driver_id)
    FROM latest
    UNION ALL
    SELECT 'team', constructor_id,
           (SELECT count(*) FROM teams WHERE teams.constructor_id = latest.constructor_id)
    FROM latest
    UNION ALL
    SELECT 'race', src_race_id, (SELECT count(*) FROM races WHERE temp_race_id = src_race_id)
    FROM latest
)
SELECT *, if(local_rows = 0, 'unmapped', 'ambiguous') AS problem, count(*) AS result_count
FROM uses
WHERE local_rows != 1
GROUP BY ALL
