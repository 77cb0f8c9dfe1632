WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY calendar_year) = 1 AS alone FROM seasons
),
rekeyed AS (
    SELECT season_id,
           if(alone, calendar_year,
              max(calendar_year) OVER () + row_number() OVER (PARTITION BY alone ORDER BY season_id)
           ) AS new_id
    FROM judged
)
SELECT race_id, season_id AS old_season_id, new_id AS season_id
FROM races LEFT JOIN rekeyed USING (season_id)
