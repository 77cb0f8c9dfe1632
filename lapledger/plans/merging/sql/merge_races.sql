WITH events AS (
    SELECT src_race_id, race_date, race_time, season_id, track_id,
           row_number() OVER (
               PARTITION BY season_id, track_id ORDER BY race_date NULLS LAST, src_race_id
           ) AS n,
           track_name || ' #' || n AS repeat_name
    FROM (SELECT DISTINCT * FROM src_races)
    JOIN tracks ON circuit_id = temp_circuit_id
    JOIN seasons ON race_year = calendar_year
),
all_tracks AS (
    SELECT track_id, track_name FROM tracks
    UNION ALL
    SELECT greatest((SELECT max(track_id) FROM tracks), (SELECT max(track_id) FROM races))
               + row_number() OVER (ORDER BY repeat_name),
           repeat_name
    FROM (SELECT repeat_name FROM events WHERE n > 1 EXCEPT SELECT track_name FROM tracks)
),
moved AS (
    SELECT * REPLACE (
        if(n = 1, track_id,
           (SELECT min(t.track_id) FROM all_tracks t WHERE track_name = repeat_name))
        AS track_id
    )
    FROM events
),
offered AS (SELECT * FROM moved QUALIFY count(*) OVER (PARTITION BY season_id, track_id) = 1),
merged AS (
    SELECT *, 'kept' AS action FROM races ANTI JOIN offered USING (season_id, track_id)
    UNION ALL
    SELECT race_id, season_id, track_id, race_date, race_time, src_race_id, 'updated'
    FROM races JOIN offered USING (season_id, track_id)
    UNION ALL
    SELECT (SELECT coalesce(max(race_id), 0)
            FROM (SELECT race_id FROM races UNION SELECT race_id FROM race_results))
               + row_number() OVER (ORDER BY src_race_id, track_id, season_id),
           season_id, track_id, race_date, race_time, src_race_id, 'inserted'
    FROM offered ANTI JOIN races USING (season_id, track_id)
)
SELECT race_id, season_id, track_id, track_name, race_day, race_start_time, temp_race_id, action
FROM merged LEFT JOIN all_tracks USING (track_id)
