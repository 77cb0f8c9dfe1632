WITH changes AS (
    SELECT * FROM (
        SELECT DISTINCT *, row(*COLUMNS(* EXCLUDE (published_at))) AS content FROM src_results
    )
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY result_id ORDER BY published_at)
)
SELECT result_id, (row_number() OVER in_order)::INT AS version_number,
       published_at AS valid_from, lead(published_at) OVER in_order AS valid_to,
       constructor_id, finish_position, race_ms
FROM changes
WINDOW in_order AS (PARTITION BY result_id ORDER BY published_at)
