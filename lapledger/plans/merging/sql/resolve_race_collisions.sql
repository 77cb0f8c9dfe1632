WITH events AS (
    SELECT src_race_id, track_id, season_id, race_date, track_name,
           count(*) OVER (PARTITION BY season_id, track_id) AS event_count,
           row_number() OVER (
               PARTITION BY season_id, track_id ORDER BY race_date NULLS LAST, src_race_id
           )::INT AS event_number
    FROM (SELECT DISTINCT * FROM src_races)
    JOIN tracks ON circuit_id = temp_circuit_id
    JOIN seasons ON race_year = calendar_year
),
named AS (
    SELECT * EXCLUDE (track_name),
           if(event_number = 1, track_name, track_name || ' #' || event_number) AS load_track_name
    FROM events
)
SELECT *, load_track_name NOT IN (SELECT track_name FROM tracks) AS needs_new_track FROM named
