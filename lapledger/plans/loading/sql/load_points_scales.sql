SELECT sheet_id,
       row_number() OVER (PARTITION BY sheet_id ORDER BY points_awarded DESC) AS position_id,
       if(points_awarded = 19, 18, points_awarded)::SMALLINT AS finish_points_award
FROM race_sheets
WHERE points_awarded != 0
