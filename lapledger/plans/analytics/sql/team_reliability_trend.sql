WITH yearly AS (
    SELECT team_id, calendar_year, count(*) AS starts,
           count(*) - count(finish_position) AS retirements
    FROM race_results JOIN races USING (race_id) JOIN seasons USING (season_id)
    WHERE classified_finish_position IS NOT NULL
    GROUP BY ALL
)
SELECT *, retirements / starts AS retirement_rate,
       sum(retirements) OVER span / sum(starts) OVER span AS three_year_rate,
       sum(retirements) OVER field / sum(starts) OVER field AS field_rate
FROM yearly
WINDOW span AS (PARTITION BY team_id ORDER BY calendar_year RANGE 2 PRECEDING),
       field AS (PARTITION BY calendar_year)
