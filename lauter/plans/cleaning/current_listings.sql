-- uses: dimension_rows
SELECT * EXCLUDE (record_no, ingestion_date, run_id, page, loaded_at)
FROM dimension_rows
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, record_no DESC) = 1
