-- uses: parsed_pages
SELECT
    ingestion_date, run_id,
    count(*) FILTER (n_records > 0) AS total_pages,
    coalesce(sum(n_records), 0)::BIGINT AS total_records,
    count(*) FILTER (n_records IS NULL) AS bad_pages,
    CASE
        WHEN bad_pages > 0 THEN 'bad_page'
        WHEN total_records = 0 THEN 'empty'
        WHEN total_records < 5000 THEN 'low_volume'
        ELSE 'ok'
    END AS verdict
FROM parsed_pages
WHERE origin = 'landed'
GROUP BY ingestion_date, run_id
