-- uses: ingest_job
SELECT
    ingestion_date, run_id, page, octet_length(body) AS n_bytes, sha256(body) AS body_sha256,
    status = 'committed' AS committed
FROM page_answers
JOIN ingest_job USING (ingestion_date, run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page) <= total_pages
