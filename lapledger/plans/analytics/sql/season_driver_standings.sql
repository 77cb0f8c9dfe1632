WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
)
SELECT calendar_year, driver_id, driver_full_name, count(*) AS starts,
       count(*) FILTER (finish_position = 1) AS wins,
       count(*) FILTER (finish_position IN (1, 2, 3)) AS podiums,
       coalesce(sum(award), 0)::BIGINT AS points,
       rank() OVER (PARTITION BY calendar_year ORDER BY points DESC, wins DESC) AS standing,
       max(points) OVER (PARTITION BY calendar_year) - points AS points_behind
FROM race_results
JOIN drivers USING (driver_id)
JOIN races USING (race_id)
JOIN seasons USING (season_id)
LEFT JOIN scale USING (finish_position)
GROUP BY calendar_year, driver_id, driver_full_name
