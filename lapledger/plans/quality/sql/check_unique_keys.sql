SELECT 'team_race_car' AS rule_name, race_results_id, count(*) OVER same AS group_size,
       max(race_results_id) OVER same AS highest_id
FROM race_results
WINDOW same AS (PARTITION BY driver_id, team_id, race_id, car_number)
QUALIFY group_size > 1
UNION ALL
SELECT 'start_finish_car', race_results_id, count(*) OVER same AS group_size,
       max(race_results_id) OVER same
FROM race_results
WINDOW same AS (PARTITION BY driver_id, start_position, finish_position, race_id, car_number)
QUALIFY group_size > 1
