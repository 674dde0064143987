-- The committed runs that have archived records, numbered in order.
-- uses: committed_runs
SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no
FROM committed_runs
SEMI JOIN listing_records USING (ingestion_date, run_id)
