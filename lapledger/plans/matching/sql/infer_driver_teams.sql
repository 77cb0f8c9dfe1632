WITH listed AS (
    SELECT lower(rtrim(driver_full_name, ' ')) AS name, min(team_id) AS team_id,
           count(DISTINCT sheet_id) AS n
    FROM race_sheets JOIN teams ON lower(rtrim(team_assoc, ' ')) = lower(rtrim(team_name, ' '))
    GROUP BY name, lower(rtrim(team_assoc, ' '))
)
SELECT driver_id, driver_full_name, first(team_id ORDER BY n DESC, team_id) AS team_id,
       coalesce(max(n), 0) AS sheets, count(n) AS team_count
FROM drivers LEFT JOIN listed ON name = lower(rtrim(driver_full_name, ' '))
GROUP BY driver_id, driver_full_name
