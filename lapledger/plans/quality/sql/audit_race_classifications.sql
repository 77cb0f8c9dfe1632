WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, driver_id) AS of_driver,
           count(*) OVER (PARTITION BY race_id, finish_position) AS in_place
    FROM race_results
)
SELECT race_id,
       count(race_results_id) AS entries,
       count(finish_position) AS finishers,
       count(*) FILTER (finish_position = 1) AS winners,
       count(finish_position) FILTER (race_ms IS NULL) AS untimed_finishers,
       count(DISTINCT driver_id) FILTER (of_driver > 1) AS repeated_drivers,
       count(DISTINCT finish_position) FILTER (in_place > 1) AS shared_places,
       coalesce(
           list_sort(list(finish_position::BIGINT) FILTER (finish_position IS NOT NULL))
               = range(1, finishers + 1),
           false
       ) AS is_sound
FROM races LEFT JOIN counted USING (race_id)
GROUP BY race_id
