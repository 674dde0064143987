-- uses: committed_runs, day_pointers
SELECT
    ingestion_date, run_id,
    row_number() OVER (PARTITION BY ingestion_date ORDER BY run_id) AS run_number,
    committed_runs.run_id IS NOT NULL AS committed,
    day_pointers.run_id IS NOT NULL AS pointed,
    (SELECT count(*) FROM raw_pages AS p WHERE p.run_id = runs.run_id) AS landed_pages,
    (SELECT count(*) FROM listing_records AS r WHERE r.run_id = runs.run_id) AS archived_records
FROM (
    SELECT ingestion_date, run_id FROM raw_pages
    UNION SELECT ingestion_date, run_id FROM listing_records
    UNION SELECT ingestion_date, run_id FROM run_markers WHERE run_id IS NOT NULL
) AS runs
LEFT JOIN committed_runs USING (ingestion_date, run_id)
LEFT JOIN day_pointers USING (ingestion_date, run_id)
