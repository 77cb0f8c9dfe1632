SELECT race_results_id, temp_driver_id AS driver_id, constructor_id AS team_id,
       temp_race_id AS race_id,
       CASE WHEN d.driver_id IS NULL OR t.team_id IS NULL OR e.race_id IS NULL THEN 'orphan'
            WHEN temp_driver_id IS NULL OR constructor_id IS NULL OR temp_race_id IS NULL
                THEN 'unlinked'
            ELSE 'remapped' END AS status
FROM race_results r
LEFT JOIN drivers d ON d.driver_id = r.driver_id
LEFT JOIN teams t ON t.team_id = r.team_id
LEFT JOIN races e ON e.race_id = r.race_id
