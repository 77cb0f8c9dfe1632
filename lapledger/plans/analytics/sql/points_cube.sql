WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
)
SELECT grouping(calendar_year, nationality, country_location)::INT AS rolled_up,
       calendar_year, nationality, country_location, count(*) AS starts,
       count(DISTINCT driver_id) AS driver_count, coalesce(sum(award), 0)::BIGINT AS points
FROM race_results
JOIN drivers USING (driver_id)
JOIN races USING (race_id)
JOIN seasons USING (season_id)
JOIN tracks USING (track_id)
LEFT JOIN scale USING (finish_position)
GROUP BY CUBE (calendar_year, nationality, country_location)
HAVING count(*) > 0
