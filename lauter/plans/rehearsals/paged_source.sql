-- uses: live_source_ingest
SELECT ingestion_date, run_id, page, octet_length(body) AS n_bytes, n_records
FROM parsed_pages
JOIN live_source_ingest USING (ingestion_date, run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page) <= total_pages
