SELECT date_trunc('week', published_at)::DATE AS week_start,
       count(*) AS deliveries,
       count(*) FILTER (src_race_id IS NULL OR src_driver_id IS NULL OR constructor_id IS NULL)
           AS missing_keys,
       count(*) - count(race_date) AS undated,
       count(*) FILTER (published_at::DATE - race_date > 2) AS delayed,
       max(published_at::DATE - race_date)::INT AS max_delay_days
FROM src_results LEFT JOIN (SELECT DISTINCT * FROM src_races) USING (src_race_id)
GROUP BY week_start
