WITH given (table_name, source_id, spelling, fits) AS (
    SELECT 'tracks', circuit_id, circuit_ref, circuit_ref IS NOT NULL
           AND greatest(length(circuit_ref), length(circuit_name), length(city), length(country)) <= 50
    FROM src_circuits
    UNION
    SELECT 'teams', constructor_id, constructor_name, constructor_name IS NOT NULL
           AND greatest(length(constructor_name), length(nationality)) <= 50
    FROM src_constructors
    UNION
    SELECT 'drivers', src_driver_id, concat(forename, ' ', surname) AS whole, trim(whole, ' ') != ''
           AND greatest(length(whole), length(driver_number), length(nationality)) <= 50
    FROM src_drivers
),
stored (table_name, id, spelling) AS (
    SELECT 'tracks', track_id, track_name FROM tracks
    UNION SELECT 'teams', team_id, team_name FROM teams
    UNION SELECT 'drivers', driver_id, driver_full_name FROM drivers
),
compared AS (
    SELECT *,
           lower(rtrim(if(comparison = 'default', spelling, strip_accents(spelling)), ' ')) AS name,
           count(*) FILTER (fits) OVER same AS offers, count(id) OVER same AS holders,
           min(id) OVER same AS lowest,
           CASE WHEN NOT fits OR offers > 1 AND (holders > 0 OR table_name != 'drivers')
                    THEN 'quarantined'
                WHEN holders > 0 THEN 'matched' ELSE 'inserted' END AS outcome
    FROM (FROM given UNION ALL BY NAME FROM stored),
         unnest(['default', 'ignore_accents']) AS listed (comparison)
    WINDOW same AS (PARTITION BY comparison, table_name, name)
)
SELECT comparison, table_name, source_id, outcome,
       if(outcome = 'matched', holders, 0) AS updated_rows,
       if(outcome = 'matched', lowest, NULL) AS local_id
FROM compared WHERE source_id IS NOT NULL
