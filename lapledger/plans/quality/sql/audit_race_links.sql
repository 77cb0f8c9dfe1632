WITH circuits AS (
    SELECT track_id,
           if(regexp_matches(track_name, '(?s). #\d+$'),
              (SELECT min(o.temp_circuit_id) FROM tracks o
               WHERE o.track_name = regexp_replace(t.track_name, ' #\d+$', '')),
              temp_circuit_id) AS own_circuit_id
    FROM tracks t
)
SELECT race_id, temp_race_id, race_day, race_date AS source_day,
       CASE WHEN temp_race_id IS NULL THEN 'unlinked'
            WHEN src_race_id IS NULL THEN 'unknown'
            WHEN calendar_year != race_year THEN 'other_season'
            WHEN own_circuit_id != circuit_id THEN 'other_track'
            WHEN race_day != race_date THEN 'other_day'
            ELSE 'agrees' END AS status
FROM races
LEFT JOIN seasons USING (season_id)
LEFT JOIN circuits USING (track_id)
LEFT JOIN (SELECT DISTINCT * FROM src_races) ON temp_race_id = src_race_id
