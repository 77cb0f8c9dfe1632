WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
judged AS (
    SELECT result_id, fastest_lap_time, trim(fastest_lap_time, ' ') AS trimmed,
           regexp_split_to_array(trimmed, '[:.]') AS f,
           CASE WHEN coalesce(trimmed, '') IN ('', '\N') THEN 'missing'
                WHEN regexp_full_match(trimmed, '\d\d?:([0-5]\d:)?[0-5]\d\.\d\d\d') THEN 'ok'
                ELSE 'invalid' END AS status
    FROM latest
)
SELECT result_id, fastest_lap_time,
       CASE WHEN status != 'ok' THEN NULL
            WHEN len(f) = 3 THEN f[1]::INT * 60000 + f[2]::INT * 1000 + f[3]::INT
            ELSE f[1]::INT * 3600000 + f[2]::INT * 60000 + f[3]::INT * 1000 + f[4]::INT
       END AS lap_ms,
       status
FROM judged
