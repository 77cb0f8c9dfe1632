WITH judged AS (
    SELECT *, count(temp_circuit_id) OVER (PARTITION BY temp_circuit_id) = 1 AS has_own_circuit,
           coalesce(max(temp_circuit_id) OVER (), 0) AS highest
    FROM tracks
),
rekeyed AS (
    SELECT track_id, track_name,
           if(has_own_circuit, temp_circuit_id,
              highest + row_number() OVER (PARTITION BY has_own_circuit ORDER BY track_id)
           ) AS new_id
    FROM judged
)
SELECT race_id, track_id AS old_track_id, new_id AS track_id, track_name
FROM races LEFT JOIN rekeyed USING (track_id)
