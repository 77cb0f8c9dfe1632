WITH latest AS (
    SELECT * FROM src_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
)
SELECT result_id,
       (SELECT coalesce(max(race_results_id), 0) FROM race_results) + row_number() OVER (
           ORDER BY src_race_id NULLS LAST, position_order NULLS LAST, result_id
       ) AS race_results_id
FROM latest
