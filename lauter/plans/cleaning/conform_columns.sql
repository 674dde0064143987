-- uses: dimension_rows
SELECT * EXCLUDE (record_no, ingestion_date, run_id, page, loaded_at) FROM dimension_rows
