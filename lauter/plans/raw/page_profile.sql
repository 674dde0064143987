-- uses: parsed_pages
SELECT
    run_id, page, octet_length(body) AS n_bytes,
    CASE WHEN n_records > 0 THEN 'ok' WHEN n_records = 0 THEN 'empty' ELSE 'bad' END AS status,
    n_records
FROM parsed_pages
WHERE origin = 'landed'
