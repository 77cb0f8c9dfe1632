WITH offered AS (SELECT DISTINCT * FROM src_races),
days AS (
    SELECT race_date, count(*) AS n, min(src_race_id) AS src_race_id, min(race_time) AS race_time
    FROM offered GROUP BY race_date
)
SELECT race_id, race_day,
       if(n = 1, race_time, race_start_time) AS race_start_time,
       if(n = 1, src_race_id, temp_race_id) AS temp_race_id,
       CASE WHEN n IS NULL THEN 'kept' WHEN n = 1 THEN 'updated' ELSE 'ambiguous' END AS action
FROM races LEFT JOIN days ON race_day = race_date
UNION ALL
SELECT NULL, NULL, NULL, src_race_id, 'rejected'
FROM offered ANTI JOIN races ON race_day = race_date
