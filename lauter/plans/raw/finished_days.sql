SELECT DISTINCT ingestion_date FROM run_markers WHERE marker = '_SUCCESS' AND run_id IS NULL
