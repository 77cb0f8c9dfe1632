WITH entries AS (
    SELECT race_id, team_id, driver_id, min(quali_position) AS quali,
           coalesce(min(finish_position), 'infinity'::DOUBLE) AS finish
    FROM race_results GROUP BY ALL
)
SELECT team_id, a.driver_id AS driver_id_a, b.driver_id AS driver_id_b, count(*) AS meetings,
       count(*) FILTER (a.quali < b.quali) AS a_quali_wins,
       count(*) FILTER (b.quali < a.quali) AS b_quali_wins,
       count(*) FILTER (a.finish < b.finish) AS a_race_wins,
       count(*) FILTER (b.finish < a.finish) AS b_race_wins
FROM entries a JOIN entries b USING (race_id, team_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
