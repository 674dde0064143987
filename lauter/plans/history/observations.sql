-- One dimension row for each listing and run.
-- uses: dimension_rows
SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY run_id) AS observation_no
FROM dimension_rows
WHERE id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY id, run_id)
