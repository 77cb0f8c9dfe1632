WITH offered AS (
    SELECT *, lower(rtrim(circuit_ref, ' ')) AS name
    FROM (SELECT DISTINCT * FROM src_circuits)
    WHERE circuit_ref IS NOT NULL
      AND greatest(length(circuit_ref), length(circuit_name), length(city), length(country)) <= 50
    QUALIFY count(*) OVER (PARTITION BY name) = 1
),
stored AS (SELECT *, lower(rtrim(track_name, ' ')) AS name FROM tracks)
SELECT * EXCLUDE (name), 'kept' AS action FROM stored ANTI JOIN offered USING (name)
UNION ALL
SELECT track_id, track_name, circuit_id, circuit_name, city, country, alt, 'updated'
FROM stored JOIN offered USING (name)
UNION ALL
SELECT (SELECT coalesce(max(track_id), 0)
        FROM (SELECT track_id FROM tracks UNION SELECT track_id FROM races))
           + row_number() OVER (ORDER BY circuit_id),
       circuit_ref, circuit_id, circuit_name, city, country, alt, 'inserted'
FROM offered ANTI JOIN stored USING (name)
