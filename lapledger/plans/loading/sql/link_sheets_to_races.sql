WITH lines AS (
    SELECT sheet_id, lower(rtrim(track_name, ' ')) AS track,
           lower(rtrim(driver_full_name, ' ')) AS driver,
           dense_rank() OVER (PARTITION BY sheet_id ORDER BY points_awarded DESC)::INT AS place,
           nullif(lower(rtrim(team_assoc, ' ')), 'null') AS team
    FROM race_sheets WHERE points_awarded > 0
),
claims AS (
    SELECT sheet_id, track, driver, place,
           if(count(DISTINCT d.driver_id) = 1, min(d.driver_id), NULL) AS driver_id,
           if(count(DISTINCT t.team_id) = 1, min(t.team_id), NULL) AS team_id
    FROM lines
    LEFT JOIN drivers d ON driver = lower(rtrim(driver_full_name, ' '))
    LEFT JOIN teams t ON team = lower(rtrim(team_name, ' '))
    WHERE track IS NOT NULL AND driver IS NOT NULL
    GROUP BY sheet_id, track, driver, place
),
venues AS (
    SELECT race_id, lower(rtrim(track_name, ' ')) AS track FROM races JOIN tracks USING (track_id)
),
placings AS (
    SELECT DISTINCT race_id, track, lower(rtrim(driver_full_name, ' ')) AS driver,
           finish_position AS place, true AS confirms
    FROM race_results JOIN venues USING (race_id) JOIN drivers USING (driver_id)
),
links AS (
    SELECT sheet_id, race_id FROM claims JOIN placings USING (track, driver, place)
    GROUP BY sheet_id, race_id
    QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY count(*) DESC, race_id) = 1
),
screened AS (
    SELECT claims.*, race_id,
           CASE WHEN race_id IS NULL THEN 'no_race'
                WHEN confirms THEN 'confirmed'
                WHEN driver_id IS NULL OR team_id IS NULL OR hosts IS NULL THEN 'unresolved'
                WHEN started THEN 'present' END AS obstacle
    FROM claims
    LEFT JOIN links USING (sheet_id)
    LEFT JOIN placings USING (race_id, track, driver, place)
    LEFT JOIN (SELECT *, true AS hosts FROM venues) USING (race_id, track)
    LEFT JOIN (SELECT DISTINCT race_id, driver_id, true AS started FROM race_results)
        USING (race_id, driver_id)
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY driver_id, race_id, obstacle) AS rivals,
           coalesce(obstacle, if(rivals > 1, 'ambiguous', 'loaded')) AS status
    FROM screened
)
SELECT sheet_id, track AS track_name, driver AS driver_full_name, place, race_id, driver_id,
       team_id, status,
       if(status = 'loaded',
          (SELECT max(race_results_id) FROM race_results)
              + row_number() OVER (PARTITION BY status ORDER BY race_id, place, driver_id),
          NULL) AS race_results_id
FROM judged
