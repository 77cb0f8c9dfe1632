WITH scale AS (
    SELECT row_number() OVER (ORDER BY points_awarded DESC) AS finish_position,
           points_awarded AS typed, if(points_awarded = 19, 18, points_awarded) AS corrected
    FROM race_sheets
    WHERE sheet_id = (SELECT min(sheet_id) FROM race_sheets) AND points_awarded != 0
)
SELECT 'team_points' AS report_name, NULL::BIGINT AS driver_id, team_id, team_name AS name,
       count(*) AS points_finishes, sum(typed)::BIGINT AS total_before,
       sum(corrected)::BIGINT AS total_after
FROM race_results JOIN scale USING (finish_position) JOIN teams USING (team_id)
GROUP BY team_id, team_name
UNION ALL
SELECT 'driver_points', driver_id, team_id, driver_full_name, count(*), sum(typed)::BIGINT,
       sum(corrected)::BIGINT
FROM race_results JOIN scale USING (finish_position) JOIN drivers USING (driver_id)
GROUP BY driver_id, team_id, driver_full_name
