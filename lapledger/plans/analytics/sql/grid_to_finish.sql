SELECT (floor(calendar_year / 10) * 10)::INT AS decade, start_position, count(*) AS starts,
       count(*) FILTER (finish_position = 1) AS wins,
       count(*) FILTER (finish_position BETWEEN 2 AND 3) AS other_podiums,
       count(*) FILTER (finish_position BETWEEN 4 AND 10) AS other_points,
       count(*) - count(finish_position) AS unclassified,
       starts - wins - other_podiums - other_points - unclassified AS other_finishes,
       avg(start_position::BIGINT - finish_position) AS avg_places_gained
FROM race_results JOIN races USING (race_id) JOIN seasons USING (season_id)
WHERE start_position >= 1
GROUP BY decade, start_position
