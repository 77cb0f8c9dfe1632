WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
),
scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
),
stored AS (
    SELECT race_id, count(*) AS n, sum(award)::BIGINT AS points
    FROM race_results LEFT JOIN scale USING (finish_position) GROUP BY ALL
),
offered AS (
    SELECT src_race_id AS temp_race_id, count(*) AS n, sum(award)::BIGINT AS points
    FROM latest LEFT JOIN scale USING (finish_position) GROUP BY ALL
)
SELECT race_id, calendar_year, track_name,
       coalesce(stored.n, 0) AS stored_results, coalesce(stored.points, 0) AS stored_points,
       coalesce(offered.n, 0) AS source_results, coalesce(offered.points, 0) AS source_points
FROM races
LEFT JOIN stored USING (race_id)
LEFT JOIN offered USING (temp_race_id)
LEFT JOIN seasons USING (season_id)
LEFT JOIN tracks USING (track_id)
