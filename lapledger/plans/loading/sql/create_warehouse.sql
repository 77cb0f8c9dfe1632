WITH typed AS (
    SELECT 'tracks' AS table_name, track_name AS spelling, NULL AS placeholder FROM race_sheets
    UNION ALL
    SELECT 'teams', team_assoc, 'null' FROM race_sheets
    UNION ALL
    SELECT 'drivers', driver_full_name, '' FROM race_sheets
),
names AS (
    SELECT table_name, lower(rtrim(spelling, ' ')) AS name, min(spelling) AS value
    FROM typed
    WHERE length(spelling) <= 50 AND name IS DISTINCT FROM placeholder
    GROUP BY table_name, name
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY value) AS id, value
FROM names
UNION ALL
SELECT 'positions', row_number() OVER (ORDER BY points_awarded DESC),
       if(points_awarded = 19, 18, points_awarded)::VARCHAR
FROM race_sheets
WHERE sheet_id = (SELECT min(sheet_id) FROM race_sheets) AND points_awarded != 0
UNION ALL
SELECT 'engine_manufacturers', *
FROM (VALUES (1, 'Avrel'), (2, 'Brontik'), (3, 'Calduro'), (4, 'Dremmo'))
