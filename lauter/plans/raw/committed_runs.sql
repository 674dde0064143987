SELECT DISTINCT ingestion_date, run_id
FROM run_markers
WHERE marker = '_SUCCESS' AND run_id IS NOT NULL
