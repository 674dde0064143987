SELECT DISTINCT ingestion_date, regexp_replace(marker_text, '^\s+|\s+$', '', 'g') AS run_id
FROM run_markers AS m
WHERE marker = '_LATEST' AND m.run_id IS NULL
