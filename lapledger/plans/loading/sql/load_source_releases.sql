WITH released AS (
    SELECT result_id, published_at,
           greatest(least(year(published_at) // 10 - 197, 5), 0)::INT AS release_number,
           row(*COLUMNS(* EXCLUDE (published_at))) AS content
    FROM src_results
),
applied AS (
    SELECT release_number, count(*) AS deliveries, arg_max(content, published_at) AS new,
           lag(new) OVER (PARTITION BY result_id ORDER BY release_number) AS old
    FROM released GROUP BY release_number, result_id
),
journal AS (
    SELECT release_number,
           coalesce(sum(deliveries), 0)::BIGINT AS rows_read,
           count(new) FILTER (old IS NULL) AS inserted,
           count(old) FILTER (old IS DISTINCT FROM new) AS updated,
           count(old) FILTER (old IS NOT DISTINCT FROM new) AS unchanged
    FROM (SELECT range::INT AS release_number FROM range(6))
    LEFT JOIN applied USING (release_number)
    GROUP BY release_number
)
SELECT *, sum(inserted) OVER (ORDER BY release_number)::BIGINT AS stored_rows FROM journal
