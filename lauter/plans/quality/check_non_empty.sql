-- uses: committed_runs
SELECT
    run_id, 'non_empty' AS check_name, count(record_no) AS total,
    (total = 0)::BIGINT AS violations, total > 0 AS passed
FROM listing_records
FULL JOIN committed_runs USING (run_id)
GROUP BY run_id
