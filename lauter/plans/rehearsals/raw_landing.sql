SELECT ingestion_date, run_id, page, octet_length(body) AS n_bytes, sha256(body) AS body_sha256
FROM raw_pages
