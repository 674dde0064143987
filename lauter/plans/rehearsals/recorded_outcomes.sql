-- How each recorded run ends if it is not skipped, and the first page that is not landed.
-- uses: parsed_pages
WITH pages AS (
    SELECT
        *,
        min(page) FILTER (coalesce(n_records, 0) = 0) OVER (PARTITION BY run_id) AS end_page,
        end_page IS NULL OR page < end_page AS landed
    FROM parsed_pages
    WHERE origin = 'recorded'
)
SELECT
    ingestion_date, run_id, end_page,
    count(*) FILTER (landed) AS total_pages,
    sum(if(landed, n_records, 0))::BIGINT AS total_records,
    CASE
        WHEN bool_or(page = end_page AND NOT answered) THEN 'fetch_failed'
        WHEN bool_or(page = end_page AND n_records IS NULL) THEN 'bad_page'
        WHEN total_records = 0 THEN 'empty'
        WHEN total_records < 5000 THEN 'low_volume'
        ELSE 'committed'
    END AS status
FROM pages
GROUP BY ingestion_date, run_id, end_page
