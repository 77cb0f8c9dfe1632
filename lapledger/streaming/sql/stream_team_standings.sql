WITH scale (finish_position, award) AS (
    VALUES (1, 25), (2, 18), (3, 15), (4, 12), (5, 10), (6, 8), (7, 6), (8, 4), (9, 2), (10, 1)
),
latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
)
SELECT race_year, constructor_id, count(*) AS result_count,
       count(*) FILTER (finish_position = 1) AS wins, coalesce(sum(award), 0)::BIGINT AS points
FROM latest
JOIN (SELECT DISTINCT * FROM src_races) USING (src_race_id)
LEFT JOIN scale USING (finish_position)
WHERE race_year IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY race_year, constructor_id
