WITH lines AS (
    SELECT sheet_id, lower(rtrim(track_name, ' ')) AS track,
           lower(rtrim(driver_full_name, ' ')) AS driver,
           dense_rank() OVER (PARTITION BY sheet_id ORDER BY points_awarded DESC) AS place
    FROM race_sheets WHERE points_awarded > 0
),
claims AS (SELECT DISTINCT * FROM lines WHERE track IS NOT NULL AND driver IS NOT NULL),
placings AS (
    SELECT DISTINCT race_id, lower(rtrim(track_name, ' ')) AS track,
           lower(rtrim(driver_full_name, ' ')) AS driver, finish_position AS place
    FROM race_results
    JOIN races USING (race_id) JOIN tracks USING (track_id) JOIN drivers USING (driver_id)
),
ranked AS (
    SELECT sheet_id, list(race_id ORDER BY n DESC, race_id) AS ids, list(n ORDER BY n DESC) AS counts
    FROM (
        SELECT sheet_id, race_id, count(*) AS n
        FROM claims JOIN placings USING (track, driver, place) GROUP BY ALL
    )
    GROUP BY sheet_id
)
SELECT sheet_id, coalesce(n, 0) AS entries, ids[1] AS race_id, coalesce(counts[1], 0) AS confirmed,
       coalesce(counts[2], 0) AS runner_up
FROM (SELECT DISTINCT sheet_id FROM race_sheets)
LEFT JOIN (SELECT sheet_id, count(*) AS n FROM claims GROUP BY sheet_id) USING (sheet_id)
LEFT JOIN ranked USING (sheet_id)
